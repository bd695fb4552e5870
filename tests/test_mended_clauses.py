"""Small cases for rules that ordinary table rows rarely exercise."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.functions.text import fold_ascii, match_key, strip_control_chars, tokenize
from shelfline.operators import bookmarks
from shelfline.session import fresh_dir


def test_nested_escapes_vanish_at_any_depth(spark):
    nested = "a" + "\\" * 10 + "t" * 10 + "b \\x"
    row = spark.createDataFrame([(nested,)], "v string").select(strip_control_chars(F.col("v")).alias("v"))
    assert row.first().v == "ab \\x"
    assert row.select(strip_control_chars(F.col("v"))).first()[0] == "ab \\x"


def test_bookmarks_survive_a_failed_write(spark):
    root = fresh_dir(spark, "bookmarks")
    assert bookmarks.latest_version(spark, root) == (-1, None)
    bookmarks.write_version(spark.createDataFrame([("a", "1")], "name string, context string"), root)
    os.makedirs(f"{root}/version=1/_temporary")  # what a write that failed leaves
    bookmarks.write_version(spark.createDataFrame([("a", "2")], "name string, context string"), root)
    _, current = bookmarks.latest_version(spark, root)
    assert [tuple(r) for r in current.select("name", "context").collect()] == [("a", "2")]


def test_stacked_and_stroked_accents_fold_at_once(spark):
    rows = spark.createDataFrame([("ế ǿ ǣ Ǽ ß й",)], "v string").select(fold_ascii(F.col("v")).alias("v"))
    assert rows.first().v == "e o ae AE ss й"


@pytest.mark.parametrize("title, tokens, key", [
    ("v1.2.30", ["v", "1.2.30"], "V ONE POINT TWO POINT THREE ZERO"),
    ("1.50L", ["1.50", "L"], "ONE POINT FIVE L"),
    ("1005", ["1005"], "ONE THOUSAND AND FIVE"),
    ("000", ["000"], "ZERO"),
    ("2000000000000003", ["2000000000000003"], "TWO THOUSAND TRILLION AND THREE"),
    ("1" + "0" * 24, ["1" + "0" * 24], "ONE TRILLION TRILLION"),
])
def test_numbers_of_any_form_stay_whole_and_are_spelled(spark, title, tokens, key):
    found = spark.createDataFrame([(title,)], "v string").select(tokenize(F.col("v")).alias("t"))
    assert found.first().t == tokens
    assert found.select(match_key(F.col("t"))).first()[0] == key
