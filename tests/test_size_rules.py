"""Size and dimension jobs against plain per-row Python versions of the
same grammar, over every raw listing of sf0.01 and of the odd-rows copy."""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfline.jobs import JOBS
from tests.test_text_rules import assert_bags_equal, raw_rows

FOLDERS = ["sf0.01", "odd"]

NUM = r"[0-9]+(?:\.[0-9]+)?"
LETTER_AFTER = r"(?![^\W\d_])"
SIZE_UNITS = ("g gm gms grams kg mg ml cl l lt ltr ltrs litre liter kl oz lb lbs gal gallon gallons kcal").split()
FRAGMENT = re.compile(
    rf"(?i)({NUM}(?:-{NUM})?)\s*({'|'.join(sorted(SIZE_UNITS, key=len, reverse=True))}){LETTER_AFTER}"
)
LENGTH = r"(?:cm|mm|m|inch|in|sqft)"
DIMENSION = re.compile(
    rf"(?i){NUM}(?:\s*{LENGTH})?\s*x\s*{NUM}(?:(?:\s*{LENGTH})?\s*x\s*{NUM})?\s*(?:inch|sqft|cm|mm|in|m){LETTER_AFTER}"
)
CANONICAL = {
    "G": "GRAMS", "GM": "GRAMS", "GRAMS": "GRAMS", "KG": "KILOGRAMS", "MG": "MILLIGRAMS",
    "L": "LITRES", "LT": "LITRES", "LTR": "LITRES", "LTRS": "LITRES", "LITRE": "LITRES", "LITER": "LITRES",
    "ML": "MILLILITRES", "CL": "CENTILITRES", "KL": "KILOLITRES", "OZ": "OUNCE",
    "GAL": "GALLONS", "GALLON": "GALLONS", "GALLONS": "GALLONS", "LB": "POUNDS",
}


def fragments(title):
    return [(m.group(0), m.group(1), m.group(2)) for m in FRAGMENT.finditer(title)]


def magnitude(number):
    if "-" in number:
        return None
    d = Decimal(number).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 9 else None


def dimension(title):
    m = DIMENSION.search(title)
    return m.group(0) if m else None


def titles(folder):
    return [r["product_name"] for r in raw_rows(folder) if r["product_name"] is not None]


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.001"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_dimensions(spark, folder):
    want = Counter((t, dimension(t)) for t in titles(folder))
    got = Counter((r[0], r[1]) for r in JOBS["extract_dimensions"](spark, base(folder)).collect())
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_size_text(spark, folder):
    want = Counter((t, tuple(f[0] for f in fragments(t))) for t in titles(folder))
    got = Counter((r[0], tuple(r[1])) for r in JOBS["extract_size_text"](spark, base(folder)).collect())
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_sizes(spark, folder):
    want = Counter((t, tuple((magnitude(n), u.upper()) for _, n, u in fragments(t))) for t in titles(folder))
    got = Counter(
        (r["product_name"], tuple((dec(s["value"]), s["unit"]) for s in r["sizes"]))
        for r in JOBS["parse_sizes"](spark, base(folder)).collect()
    )
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_units(spark, folder):
    want = Counter(
        (t, tuple(CANONICAL.get(u.upper(), "FAILED") for _, _, u in fragments(t))) for t in titles(folder)
    )
    got = Counter((r[0], tuple(r[1])) for r in JOBS["canonical_units"](spark, base(folder)).collect())
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_failed_sizes(spark, folder):
    def expected(t):
        parsed = [(magnitude(n), CANONICAL.get(u.upper(), "FAILED")) for _, n, u in fragments(t)]
        kept = tuple(p for p in parsed if p[1] != "FAILED")
        first = kept[0] if kept else (None, None)
        return (t, kept, len(kept) < len(parsed), first[0], first[1])

    want = Counter(expected(t) for t in titles(folder))
    got = Counter(
        (r["product_name"], tuple((dec(s["value"]), s["unit"]) for s in r["sizes"]), r["unit_failed"],
         dec(r["size_value"]), r["size_unit"])
        for r in JOBS["drop_failed_sizes"](spark, base(folder)).collect()
    )
    assert_bags_equal(got, want)


@pytest.mark.parametrize("title, want", [
    ("Juice 500g+1L", ["500g", "1L"]),
    ("Cola 6 x 330ml", ["330ml"]),
    ("Potatoes 1-2kg", ["1-2kg"]),
    ("Pants Size 4", []),
    ("Oil 1.5 Ltr", ["1.5 Ltr"]),
    ("Grapes 500grams pack", ["500grams"]),
    ("Gloves 12 large", []),
])
def test_fragment_examples(title, want):
    assert [f[0] for f in fragments(title)] == want


@pytest.mark.parametrize("title, want", [
    ("Tray 30 x 20cm", "30 x 20cm"),
    ("Tray 30cm x 20cm", "30cm x 20cm"),
    ("Box 10x20x5 cm", "10x20x5 cm"),
    ("Cola 6 x 330ml", None),
    ("Rug 2 X 3m", "2 X 3m"),
])
def test_dimension_examples(spark, title, want):
    from pyspark.sql import functions as F
    from shelfline.functions import attributes
    assert dimension(title) == want
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(attributes.dimension(F.col("t"))).first()[0] == want
