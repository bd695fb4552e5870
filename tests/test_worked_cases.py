"""Worked cases through the whole cleaning chain and single steps: prices,
size labels, pack arithmetic, units, match keys and departments.  Source S
removes dimensions from the key; C and L keep them.  All listings are made
up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.functions import attributes as A
from shelfline.functions import text as T
from shelfline.operators.conform import RAW_COLUMNS
from shelfline.plans.cleaning import clean_listings

RAW_DDL = ", ".join(f"{c} {'timestamp' if c == 'scraped_at' else 'string'}" for c in RAW_COLUMNS)
STAMP = dt.datetime(2024, 5, 1, 3, 0, tzinfo=dt.timezone.utc)
TAXONOMY = [("C", "Cooking Ingredients", "GROCERY"), ("L", "Pasta&rice", "GROCERY"),
            ("S", "Dairy", "DAIRY AND EGGS"), ("C", "Dairy", "DAIRY AND EGGS")]


CHAIN_CASES = [
    ("C", "Northmart Full Cream Milk 1L", "Size: 1L", "Dairy",
     "NORTHMART FULL CREAM MILK", "1", "LITRES", None, True, "DAIRY AND EGGS"),
    ("C", "Acme Vitamin C 500g", "Size: 500g", "Dairy", "ACME VITAMIN C", "500", "GRAMS", None, False,
     "DAIRY AND EGGS"),
    ("C", "Acme Cola", "Size: 6 x 330ml", "Dairy", "ACME COLA", "330", "MILLILITRES", 6, False, "DAIRY AND EGGS"),
    ("C", "Acme Stock Cubes 80g", None, "Cooking ingredients", "ACME STOCK CUBES", "80", "GRAMS", None, False,
     "GROCERY"),
    ("L", "Palmgrove Basmati Rice 5kg", None, "Pasta&rice", "PALMGROVE BASMATI RICE", "5", "KILOGRAMS", None, True,
     "GROCERY"),
    ("L", "Acme Cola 6 x 330ml", None, "Pasta&rice", "ACME COLA", "330", "MILLILITRES", 6, False, "GROCERY"),
    ("L", "Acme Wrap 2 x 10pcs", None, "Pasta&rice", "ACME WRAP", None, None, 20, False, "GROCERY"),
    ("L", "Acme Foil 30cm x 20cm", None, "Pasta&rice", "ACME FOIL THIRTY CM X TWENTY CM", None, None, None, False,
     "GROCERY"),
    ("S", "Acme Tray 30 x 20cm", None, "Dairy", "ACME TRAY", None, None, None, False, "DAIRY AND EGGS"),
    ("S", "Cedarline Fresh Milk 2L", None, "Dairy", "CEDARLINE FRESH MILK", "2", "LITRES", None, True,
     "DAIRY AND EGGS"),
    ("S", "Acme Juice 500ml Box", None, "Dairy", "ACME JUICE BOX", "500", "MILLILITRES", None, False,
     "DAIRY AND EGGS"),
    ("S", "Acme Bar 90kcal", None, "Dairy", "ACME BAR", None, None, None, False, "DAIRY AND EGGS"),
]


@pytest.fixture(scope="module")
def chain(spark):
    """Every chain case cleaned in one job, by (source, title)."""
    raw = spark.createDataFrame(
        [(c[0], c[3], c[1], "AED 5.00", None, c[2], None, None, f"run-20240501-{c[0]}", STAMP) for c in CHAIN_CASES],
        RAW_DDL,
    )
    tax = spark.createDataFrame(TAXONOMY, "source string, category string, department string")
    return {(r["source"], r["product_name"]): r for r in clean_listings(raw, tax).collect()}


@pytest.mark.parametrize("source, name, label, category, key, value, unit, pack, private, department", CHAIN_CASES)
def test_cleaning_chain(chain, source, name, label, category, key, value, unit, pack, private, department):
    r = chain[(source, name)]
    assert r["match_key"] == key
    assert (r["size_value"], r["size_unit"]) == ((Decimal(value), unit) if value else (None, None))
    assert r["pack_count"] == pack
    assert r["is_private_label"] is private
    assert r["department"] == department


def test_dimension_is_not_a_pack(chain):
    r = chain[("L", "Acme Foil 30cm x 20cm")]
    assert r["dimension"] == "30cm x 20cm"
    assert r["pack_count"] is None


def test_failed_unit_is_dropped_and_flagged(chain):
    r = chain[("S", "Acme Bar 90kcal")]
    assert r["sizes"] == [] and r["unit_failed"] is True and r["size_unit"] is None


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text, want", [
    ("AED 12.50", Decimal("12.50")), ("AED 1,299.00", Decimal("1299.00")), ("AED 12", Decimal("12.00")),
    ("  AED 3.10 ", Decimal("3.10")), ("AED 2.345", Decimal("2.35")), ("None", None), ("nan", None),
    ("", None), (None, None),
])
def test_prices(spark, text, want):
    assert one(spark, A.parse_price, text) == want


@pytest.mark.parametrize("title, want", [
    ("7UP", "SEVEN UP"), ("JUICE 100%", "JUICE ONE HUNDRED PERCENT"),
    ("6-12 MONTHS", "SIX TO TWELVE MONTHS"), ("SUGAR-FREE", "SUGAR FREE"),
    ("Rice, Long Grain", "RICE LONG GRAIN"),
])
def test_match_keys(spark, title, want):
    assert one(spark, lambda c: T.match_key(T.tokenize(c)), title) == want


@pytest.mark.parametrize("phrases, want", [(["3+1"], 4), (["2 x 3 x 4"], 24), (["2 x 10pcs"], 20),
                                           (["Pack of 6"], 6), (["6s"], 6), ([], None)])
def test_pack_arithmetic(spark, phrases, want):
    df = spark.createDataFrame([(phrases,)], "p array<string>")
    assert df.select(A.pack_count(F.col("p"))).first()[0] == want


def test_units_of_a_combined_size(spark):
    df = spark.createDataFrame([("Juice 500g+1L",)], "t string")
    units = df.select(A.canonical_units(A.parsed_sizes(F.col("t")))).first()[0]
    assert units == ["GRAMS", "LITRES"]
