"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the query that
applies it to the ``documents`` or ``pages`` table.
"""
