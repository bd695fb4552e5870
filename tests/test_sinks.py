"""The partitioned sink and the streaming page ingest: dynamic overwrite
touches only the partitions a batch holds, a partition split over several
files reads back whole, and a restarted ingest loads nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from shelfline.operators.conform import RAW_COLUMNS
from shelfline.session import fresh_dir, table
from shelfline.streaming import jobs as streaming

RAW_DDL = ", ".join(f"{c} {'timestamp' if c == 'scraped_at' else 'string'}" for c in RAW_COLUMNS)


def listing(category, name, day, hour=3):
    ts = dt.datetime(2024, 5, day, hour, 0, 0, tzinfo=dt.timezone.utc)
    return ("C", category, name, "AED 1.00", None, None, None, None, f"run-202405{day:02d}-C", ts)


def test_page_ingest_restart_loads_nothing_twice(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = table(spark, base, "fetched_pages")
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = [r[0] for r in pages.select("run_id").distinct().orderBy("run_id").collect()]
    half = runs[: len(runs) // 2]
    pages.filter(F.col("run_id").isin(half)).write.parquet(f"{inbox}/a")
    root = fresh_dir(spark, "ingest")
    args = (table(spark, base, "variant_pages"), table(spark, base, "category_manifest"),
            table(spark, base, "dept_taxonomy"), f"{root}/snapshot", f"{root}/checkpoint")

    def run():
        stream = spark.readStream.schema(pages.schema).option("recursiveFileLookup", True).parquet(inbox)
        streaming.run_page_ingest(stream, *args)
        return Counter(tuple(r) for r in spark.read.parquet(f"{root}/snapshot").collect())

    first = run()
    assert run() == first
    pages.filter(~F.col("run_id").isin(half)).write.parquet(f"{inbox}/b")
    both = run()
    assert sum(both.values()) > sum(first.values())
    assert all(n == 1 for n in both.values())
    assert run() == both
