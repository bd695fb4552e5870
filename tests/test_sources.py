"""Staged files, job logs, stored responses and the stage writer against
plain Python readings of the same tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfline.jobs import JOBS
from tests.test_text_rules import assert_bags_equal

FOLDERS = ["sf0.01", "odd"]
DEADLINE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def rows_of(folder, name):
    return pq.read_table(os.path.join(base(folder), f"{name}.parquet")).to_pylist()


def lines_by_path(folder):
    by_path = defaultdict(dict)
    for r in rows_of(folder, "stage_lines"):
        by_path[r["path"]][r["line_no"]] = r["line"]
    return by_path


def json_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- responses
def truthy(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, (str, list, dict)):
        return len(v) > 0
    return False


def live(body):
    obj = json_object(body)
    if obj is None or not ("Result" in obj or "result" in obj):
        return False
    flag = obj["Result"] if "Result" in obj else obj["result"]
    rec = obj.get("rows")
    if isinstance(rec, str):
        ok = rec.strip() != ""
    elif isinstance(rec, (list, dict)):
        ok = len(rec) > 0
    else:
        ok = True
    return truthy(flag) and ok


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_live_responses(spark, folder):
    want = Counter(
        r["response_id"] for r in rows_of(folder, "api_responses")
        if live(r["body"]) and utc(r["fetched_at"]) <= DEADLINE
    )
    got = Counter(r[0] for r in JOBS["filter_live_responses"](spark, base(folder)).select("response_id").collect())
    assert_bags_equal(got, want)


# ---------------------------------------------------------------- job logs
def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))
