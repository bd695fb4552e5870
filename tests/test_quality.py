"""The attribute-coverage report against counts taken row by row from the
cleaned listings it summarises."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from shelfline.jobs import JOBS
from shelfline.plans.cleaning import clean_listings
from shelfline.plans.quality import attribute_coverage
from shelfline.session import table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attribute_coverage(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    typed = clean_listings(table(spark, base, "raw_listings"), table(spark, base, "dept_taxonomy"))
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in typed.select("source", "category", "size_unit", "pack_count", "dimension", "unit_failed").collect():
        c = want[(r["source"], r["category"])]
        c[0] += 1
        c[1] += r["size_unit"] is not None
        c[2] += r["pack_count"] is not None
        c[3] += r["dimension"] is not None
        c[4] += bool(r["unit_failed"])
    got = {(r["source"], r["category"]): r for r in JOBS["attribute_coverage"](spark, base).collect()}
    assert set(got) == set(want)
    for key, (n, size, pack, dim, failed) in want.items():
        r = got[key]
        assert (r["listings"], r["with_size"], r["with_pack"], r["with_dimension"], r["unit_failed"]) == (
            n, size, pack, dim, failed)
        assert r["size_share"] == pytest.approx(size / n)


def test_attribute_coverage_on_made_up_rows(spark):
    typed = spark.createDataFrame(
        [("C", "Tea", "GRAMS", 4, None, False), ("C", "Tea", None, None, "30 x 20cm", True),
         ("S", "Tea", None, None, None, None)],
        "source string, category string, size_unit string, pack_count bigint, dimension string, unit_failed boolean",
    )
    rows = {(r.source, r.category): r for r in attribute_coverage(typed).collect()}
    assert tuple(rows[("C", "Tea")])[2:] == (2, 1, 1, 1, 1, 0.5)
    assert tuple(rows[("S", "Tea")])[2:] == (1, 0, 0, 0, 0, 0.0)
