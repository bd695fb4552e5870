"""Resuming a crawl load from its bookmark: the first run selects the pages
after the stored bookmark and advances it to the latest selected fetch; a
rerun selects nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfline.operators import bookmarks as B
from shelfline.session import fresh_dir, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rerun_selects_nothing(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    root = fresh_dir(spark, "bookmarks")
    B.write_version(table(spark, base, "job_bookmarks"), root)
    pages = table(spark, base, "fetched_pages")
    first = B.resume_from_bookmark(pages, root, "listing_refresh", fresh_dir(spark, "pages"))
    assert first.count() > 0
    latest = first.agg(F.max("fetched_at")).first()[0]
    _, marks = B.latest_version(spark, root)
    assert B.bookmark_instant(marks, "listing_refresh") == latest
    again = B.resume_from_bookmark(pages, root, "listing_refresh", fresh_dir(spark, "pages"))
    assert again.count() == 0
    _, marks_after = B.latest_version(spark, root)
    assert B.bookmark_instant(marks_after, "listing_refresh") == latest


def test_bookmark_text_keeps_fraction_only_when_present(spark):
    df = spark.createDataFrame(
        [("2024-03-05 10:11:12",), ("2024-03-05 10:11:12.250000",)], "t string"
    ).select(F.to_timestamp("t").alias("ts"))
    texts = [r[0] for r in df.select(B.bookmark_text(F.col("ts"), spark)).collect()]
    assert texts == ["2024-03-05 10:11:12", "2024-03-05 10:11:12.250000"]
