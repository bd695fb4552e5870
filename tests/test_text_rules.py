"""Title and field clean-up jobs against plain per-row Python versions of
the same rules, over every raw listing of sf0.01 and of the odd-rows copy,
plus worked examples."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfline.jobs import JOBS

FOLDERS = ["sf0.01", "odd"]
PLACEHOLDER_FIELDS = ["product_name", "price_original", "price_discount", "size_label", "origin"]


def raw_rows(folder: str) -> list[dict]:
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "raw_listings.parquet")
    return pq.read_table(path).to_pylist()


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def spark_bag(df, cols) -> Counter:
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def assert_bags_equal(got: Counter, want: Counter):
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"only in Spark: {list(extra.items())[:3]}\nonly expected: {list(missing.items())[:3]}"
    )


# ---------------------------------------------------------------- plain versions
def missing_to_none(v):
    if v is None:
        return None
    t = v.strip()
    return None if t == "" or t.lower() in ("none", "nan") else v


def strip_controls(v):
    if v is None:
        return None
    return re.sub(r"\\[tnr]", "", re.sub(r"[\t\n\r]", "", v))


def clean_title(source, v):
    v = v.replace("'", "")
    if source == "S":
        v = re.sub(r"[\n\r ]", " ", v).replace(",", "-")
        return v.strip()
    return re.sub(r"\s+", " ", v).strip()


SPECIAL_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O"}


def fold(v):
    out = []
    for ch in v:
        if ch in SPECIAL_FOLDS:
            out.append(SPECIAL_FOLDS[ch])
        elif "LATIN" in unicodedata.name(ch, "") and ord(ch) > 127:
            out.append("".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c)))
        else:
            out.append(ch)
    return "".join(out)


DIGIT_WORDS = "zero one two three four five six seven eight nine".split()


def protect(v):
    return re.sub(
        r"(?i)(?<!\w)(size|stage)(\s+)([0-9])(?![0-9.]|[^\W\d_])",
        lambda m: m.group(1) + m.group(2) + DIGIT_WORDS[int(m.group(3))],
        v,
    )


def tokens(v):
    v = re.sub(r"(?<=[0-9])-(?=[0-9])", " TO ", v)
    v = v.replace("-", " ")
    out = []
    for piece in re.split(r"\s+", v):
        out.extend(t for t in re.findall(r"[0-9]+(?:\.[0-9]+)*|[^0-9]+", piece) if t)
    return out


# ---------------------------------------------------------------- comparisons
@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_missing(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols = ["source", "category", "run_id"] + PLACEHOLDER_FIELDS + ["product_url"]
    want = bag(
        tuple(missing_to_none(r[c]) if c in PLACEHOLDER_FIELDS else r[c] for c in cols)
        for r in raw_rows(folder)
    )
    assert_bags_equal(spark_bag(JOBS["normalize_missing"](spark, base), cols), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_strip_control_chars(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols = ["source", "category", "product_name", "price_original", "price_discount",
            "size_label", "origin", "product_url", "run_id"]
    want = bag(tuple(strip_controls(r[c]) for c in cols) for r in raw_rows(folder))
    assert_bags_equal(spark_bag(JOBS["strip_control_chars"](spark, base), cols), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_titles(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = bag(
        (r["source"], r["product_name"], clean_title(r["source"], r["product_name"]))
        for r in raw_rows(folder) if r["product_name"] is not None
    )
    got = spark_bag(JOBS["clean_titles"](spark, base), ["source", "product_name", "title"])
    assert_bags_equal(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fold_ascii(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = bag((r["product_name"], fold(r["product_name"])) for r in raw_rows(folder) if r["product_name"] is not None)
    assert_bags_equal(spark_bag(JOBS["fold_ascii"](spark, base), ["product_name", "folded"]), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_protect_size_labels(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = bag((r["product_name"], protect(r["product_name"])) for r in raw_rows(folder) if r["product_name"] is not None)
    assert_bags_equal(spark_bag(JOBS["protect_size_labels"](spark, base), ["product_name", "protected"]), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokenize_titles(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = bag(
        (r["product_name"], tuple(tokens(r["product_name"])))
        for r in raw_rows(folder) if r["product_name"] is not None
    )
    got = Counter(
        (r["product_name"], tuple(r["tokens"]))
        for r in JOBS["tokenize_titles"](spark, base).collect()
    )
    assert_bags_equal(got, want)


# ---------------------------------------------------------------- worked examples
def one_title(spark, title, source="C"):
    return spark.createDataFrame([(source, title)], "source string, product_name string")


@pytest.mark.parametrize("title, want", [
    ("Pants size 4", "Pants size four"),
    ("Milk Stage 2", "Milk Stage two"),
    ("Jeans SIZE\t3 blue", "Jeans SIZE\tthree blue"),
    ("size 12", "size 12"),
    ("size 4kg", "size 4kg"),
    ("size 4.5", "size 4.5"),
    ("Oversize 4", "Oversize 4"),
])
def test_protect_examples(spark, title, want):
    from shelfline.functions.text import protect_size_labels
    got = one_title(spark, title).select(protect_size_labels(F.col("product_name"))).first()[0]
    assert got == want == protect(title)


@pytest.mark.parametrize("title, want", [
    ("6-12 Months", ["6", "TO", "12", "Months"]),
    ("Sugar-Free 7UP", ["Sugar", "Free", "7", "UP"]),
    ("Water 1.5L x6", ["Water", "1.5", "L", "x", "6"]),
    ("  a b ", ["a", "b"]),
])
def test_tokenize_examples(spark, title, want):
    from shelfline.functions.text import tokenize
    got = one_title(spark, title).select(tokenize(F.col("product_name"))).first()[0]
    assert got == want == tokens(title)


def test_strip_control_chars_idempotent(spark):
    from shelfline.functions.text import strip_control_chars
    # Made-up cell with real and spelled-out control characters.
    cell = "a\tb\\tc\nd\\ne\rf\\rg h "
    df = spark.createDataFrame([(cell,)], "v string")
    once = df.select(strip_control_chars(F.col("v")).alias("v"))
    twice = once.select(strip_control_chars(F.col("v")).alias("v"))
    assert once.first()[0] == twice.first()[0] == "abcdefg h "
