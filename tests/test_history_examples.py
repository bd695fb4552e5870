"""Worked examples for the promotion-run and price-outlier reports on small
made-up histories with odd rows (unreadable prices, repeated rows, a
product missing from a load day)."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.plans.reports import price_outliers, promo_runs

COLUMNS = ("source", "product_name", "match_key", "price_original", "price_discount", "size_text",
           "size_value", "size_unit", "pack_count", "dimension", "category", "department", "comments",
           "ingestion_date")
DDL = ", ".join(f"{c} string" for c in COLUMNS)


def row(key, day, original, discount, source="C"):
    stamp = f"2024-05-{day:02d} 06:00:00 +0400"
    return (source, key.title(), key, original, discount, "500g", "500", "GRAMS", None, None, "Tea", "BEVERAGES",
            None, stamp)


def test_promo_runs(spark):
    rows = [
        row("TEA", 1, "10.00", "8.00"), row("TEA", 1, "10.00", "8.00"),   # repeated row
        row("TEA", 2, "10.00", "5.00"), row("TEA", 2, "10.00", "0"),      # deepest on day 2: 50%
        row("TEA", 3, "10.00", "0"),                                      # no sale: run ends
        row("TEA", 4, "10.00", "9.00"),
        row("TEA", 6, "10.00", "9.50"),                                   # not loaded on day 5
        row("TEA", 7, "None", "9.00"),                                    # unreadable regular price
        row("MILK", 1, "4.00", "4.00"), row("MILK", 2, "4.00", "4.50"),   # equal or higher: no sale
        row("TEA", 1, "10.00", "7.00", source="S"),
    ]
    got = sorted(tuple(r) for r in promo_runs(spark.createDataFrame(rows, DDL)).collect())
    assert got == [
        ("C", "TEA", dt.date(2024, 5, 1), dt.date(2024, 5, 2), 2, pytest.approx(50.0)),
        ("C", "TEA", dt.date(2024, 5, 4), dt.date(2024, 5, 6), 2, pytest.approx(10.0)),
        ("S", "TEA", dt.date(2024, 5, 1), dt.date(2024, 5, 1), 1, pytest.approx(30.0)),
    ]


def test_price_outliers(spark):
    rows = [
        row("OIL", 1, "10.00", None), row("OIL", 2, "11.00", None), row("OIL", 3, "9.00", None),
        row("OIL", 4, "1200.00", None),
        row("OIL", 7, "1,200.00", None),                      # stored prices have no separators: unreadable
        row("OIL", 5, "0.50", None), row("OIL", 5, "nan", None),
        row("OIL", 6, "10.50", None), row("OIL", 6, "10.50", None),
        row("RICE", 1, "5.00", None), row("RICE", 2, "49.00", None),
    ]
    got = sorted(
        (r["match_key"], r["price"], r["median_price"])
        for r in price_outliers(spark.createDataFrame(rows, DDL)).collect()
    )
    # OIL load prices 10, 11, 9, 1200, 0.5, 10.5: median 10.25.
    assert [(k, float(p), m) for k, p, m in got] == [("OIL", 0.5, 10.25), ("OIL", 1200.0, 10.25)]
