"""Approximate reports against exact answers, and the streaming counts
against a batch count, including a stop and restart from the checkpoint."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfline.jobs import JOBS
from shelfline.streaming import jobs as streaming
from tests.test_text_rules import assert_bags_equal

FOLDERS = ["sf0.01", "odd"]


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def snapshot_rows(folder):
    return pq.read_table(os.path.join(base(folder), "catalog_snapshot.parquet")).to_pylist()


def price(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 10:
        return None
    return d.quantize(Decimal("0.01"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_products(spark, folder):
    exact = defaultdict(set)
    for r in snapshot_rows(folder):
        exact[(r["department"], r["ingestion_date"][:7])].add((r["source"], r["match_key"]))
    got = {(r[0], r[1]): r[2] for r in JOBS["approx_distinct_products"](spark, base(folder)).collect()}
    assert set(got) == set(exact)
    for key, products in exact.items():
        n = len(products)
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_price_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in snapshot_rows(folder):
        groups[(r["source"], r["department"])].append(price(r["price_original"]))
    got = {(r[0], r[1]): r for r in JOBS["approx_price_quantiles"](spark, base(folder)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        prices = sorted(v for v in values if v is not None)
        n = len(prices)
        row = got[key]
        assert row["n"] == n
        if n == 0:
            assert row["p50"] is None and row["p90"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if float(p) == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, col)


def batch_counts(raw):
    late = F.to_date("scraped_at") < F.to_date(F.regexp_extract("run_id", r"run-(\d{8})", 1), "yyyyMMdd")
    return raw.groupBy("source", "run_id", "category").agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late_rows")
    )


def test_stream_counts_survive_restart(spark):
    raw = spark.read.parquet(os.path.join(base("odd"), "raw_listings.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, result, checkpoint = f"{work}/inbox", f"{work}/result", f"{work}/checkpoint"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    schema = raw.schema
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(inbox)
    streaming.run_category_counts(stream, result, checkpoint)
    parts[2].coalesce(1).write.parquet(f"{inbox}/part2")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(inbox)
    streaming.run_category_counts(stream, result, checkpoint)
    cols = ["source", "run_id", "category", "rows", "late_rows"]
    got = Counter(tuple(r) for r in streaming.read_category_counts(spark, result).select(*cols).collect())
    want = Counter(tuple(r) for r in batch_counts(raw).select(*cols).collect())
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_category_counts_job(spark, folder):
    raw = spark.read.parquet(os.path.join(base(folder), "raw_listings.parquet"))
    cols = ["source", "run_id", "category", "rows", "late_rows"]
    got = Counter(tuple(r) for r in JOBS["stream_category_counts"](spark, base(folder)).select(*cols).collect())
    want = Counter(tuple(r) for r in batch_counts(raw).select(*cols).collect())
    assert_bags_equal(got, want)


def test_stream_counts_continue_after_compaction(spark):
    raw = spark.read.parquet(os.path.join(base("odd"), "raw_listings.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, checkpoint = f"{work}/inbox", f"{work}/checkpoint"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=11)
    schema = raw.schema

    def run(result):
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(inbox)
        streaming.run_category_counts(stream, result, checkpoint)

    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")
        run(f"{work}/result")
    streaming.compact_category_counts(spark, f"{work}/result", f"{work}/compacted")
    parts[2].coalesce(1).write.parquet(f"{inbox}/part2")
    run(f"{work}/compacted")
    cols = ["source", "run_id", "category", "rows", "late_rows"]
    got = Counter(tuple(r) for r in streaming.read_category_counts(spark, f"{work}/compacted").select(*cols).collect())
    want = Counter(tuple(r) for r in batch_counts(raw).select(*cols).collect())
    assert_bags_equal(got, want)
