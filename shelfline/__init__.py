"""shelfline: retail product-catalogue processing on Spark.

Archived listing pages and raw extracts become typed catalogue tables:
product cards are pulled out of pages, titles are mined for sizes, units,
pack counts and dimensions, categories are mapped to one department list,
and timestamped, de-duplicated snapshots are appended to schema-evolving
tables with a load audit.  Every step is a ``DataFrame -> DataFrame``
transform; the ``*_job(spark, tables_dir)`` functions run a step over the
Parquet tables found in ``tables_dir``.
"""

__all__ = ["session", "profiles"]
