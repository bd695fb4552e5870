"""Polled-job loads, published source tables, and reading staged files from a
folder."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shelfline.plans import cleaning, polling
from shelfline.plans.product_history import VERSION_COLUMNS, apply_loads
from shelfline.session import fresh_dir, table


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def expected_records(responses, marks):
    """Records of the new live responses, in plain Python."""
    out = set()
    for r in responses:
        since = None
        try:
            since = dt.datetime.strptime(marks.get(r.job_name) or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pass
        if since and r.fetched_at <= since:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        flag = body.get("Result", body.get("result")) if isinstance(body, dict) else None
        if not flag or not isinstance(body.get("rows"), list):
            continue
        for i, record in enumerate(body["rows"]):
            if isinstance(record, dict):
                whole = [v if type(v := record.get(k)) is int else None for k in ("sku", "qty")]
                out.add((r.response_id, r.job_name, r.fetched_at, i, *whole))
    return out


def test_a_stop_before_the_bookmark_loses_and_repeats_nothing(spark, monkeypatch):
    root = fresh_dir(spark, "polling")
    at = dt.datetime(2024, 5, 1)
    body = '{"Result": true, "rows": [{"sku": 1, "qty": 2.0}, 5, {"SKU": 3, "qty": 4}]}'
    responses = spark.createDataFrame([(1, "j", at, body)], "response_id long, job_name string, fetched_at timestamp, body string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(polling, "write_version", stop)
        polling.load_job_records(responses, f"{root}/marks", f"{root}/records")
    polling.load_job_records(responses, f"{root}/marks", f"{root}/records")
    stored = spark.read.parquet(f"{root}/records").select("record_pos", "sku", "qty").collect()
    assert sorted(map(tuple, stored), key=repr) == [(0, 1, None), (2, None, 4)]


@pytest.mark.parametrize("until", ["2024-02-10", "2024-09-01", "2025-01-01"])
def test_versions_do_not_depend_on_how_loads_are_split(spark, until):
    history = table(spark, folder("odd"), "catalog_snapshot").filter("source = 'S'")
    whole = apply_loads(fresh_dir(spark, "versions"), history).select(*VERSION_COLUMNS)
    root = fresh_dir(spark, "versions")
    apply_loads(root, history.filter(F.col("ingestion_date") < until))
    parts = apply_loads(root, history.filter(F.col("ingestion_date") >= until))
    assert set(map(tuple, parts.select(*VERSION_COLUMNS).collect())) == set(map(tuple, whole.collect()))
    again = apply_loads(root, history).select(*VERSION_COLUMNS)
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0


def test_a_large_file_of_listings_is_cleaned_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    columns = {name: F.lit(None).cast("string") for name in ("price_discount", "size_label", "origin", "product_url")}
    named = F.concat(F.lit("Green Tea "), F.col("id"))
    raw = spark.range(400).select(
        F.lit("S").alias("source"), F.lit("Tea").alias("category"), named.alias("product_name"),
        F.lit("AED 2.00").alias("price_original"), F.lit("run-20240501-S").alias("run_id"),
        F.current_timestamp().alias("scraped_at"), *[value.alias(name) for name, value in columns.items()],
    )
    path = fresh_dir(spark, "listings")
    raw.coalesce(1).write.parquet(path)
    taxonomy = spark.createDataFrame([("S", "Tea", "BEVERAGES")], "source string, category string, department string")
    clean = cleaning.clean_listings(spark.read.parquet(path), taxonomy)
    assert clean.select(F.spark_partition_id()).distinct().count() == 40
    assert clean.select("product_name").distinct().count() == 400
