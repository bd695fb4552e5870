"""Typed history, markup drift, staged cells and title attributes on small
made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfline.functions.attributes import label_pack_phrase, label_size_text, strip_attributes
from shelfline.plans.cleaning import clean_listings
from shelfline.plans.comparisons import listing_gaps
from shelfline.plans.departments import suggest_departments
from shelfline.plans.markup import markup_drift
from shelfline.plans.saved_extracts import clean_saved_extracts
from shelfline.plans.typed_history import type_history
from shelfline.session import fresh_dir
from tests.test_history_examples import DDL, row


def test_every_history_row_is_typed_or_rejected(spark):
    good = [row("TEA", 1, " 10.005 ", "0"), row("TEA", 1, " 10.005 ", "0"), row("TEA", 2, None, None)]
    bad = [row("TEA", 3, "1,000", None), row("TEA", 3, "1e3", None), row("TEA", 3, "99999999999", None),
           (*row("TEA", 3, "1", None)[:-1], "2024-02-30 06:00:00 +0400"), (*row("TEA", 3, "1", None)[:-1], "2024-02-01")]
    rejected = fresh_dir(spark, "rejected")
    history = spark.createDataFrame(good + bad, DDL)
    typed = type_history(history, fresh_dir(spark, "typed"), rejected)
    got = [(r.load_day.day, r.price_original and float(r.price_original), r.price_discount) for r in typed.collect()]
    assert sorted(got, key=str) == [(1, 10.01, None), (1, 10.01, None), (2, None, None)]
    assert sorted(map(str, spark.read.parquet(rejected).collect())) == sorted(map(str, history.collect()[3:]))


def test_gaps_count_only_days_on_which_the_category_was_loaded(spark):
    """Tea is sold out on days 3 and 7, and gone after day 8; day 5 had no load."""
    loads = {"MILK": [1, 2, 3, 4, 6, 7, 8, 9, 10], "TEA": [2, 4, 6, 8, 8]}
    rows = [row(key, day, "1", None) for key, days in loads.items() for day in days]
    got = sorted(tuple(r)[2:] for r in listing_gaps(spark.createDataFrame(rows, DDL)).collect())
    day = lambda n: dt.date(2024, 5, n)
    assert got == [("TEA", day(3), day(3), 1, True), ("TEA", day(7), day(7), 1, True), ("TEA", day(9), day(10), 2, False)]


def test_a_run_without_cards_shows_in_markup_drift(spark, odd):
    """The pages of the last run of source C are replaced by empty ones."""
    pages = spark.read.parquet(f"{odd}/fetched_pages.parquet").filter("source = 'C'")
    runs = sorted(r.run_id for r in pages.select("run_id").distinct().collect())
    emptied = pages.withColumn("html", F.when(F.col("run_id") == runs[-1], "<html></html>").otherwise(F.col("html")))
    got = {(r.run_id, r.field): r for r in markup_drift(emptied).collect()}
    assert len(got) == 4 * len(runs)
    last, first = got[runs[-1], "product_name"], got[runs[0], "product_name"]
    assert last.pages > 0 and (last.cards, last.missing, last.missing_share) == (0, 0, None)
    before = [got[run, "origin"] for run in runs[:-1]]
    cards, missing = sum(r.cards for r in before), sum(r.missing for r in before)
    assert cards and got[runs[-1], "origin"].earlier_share == pytest.approx(missing / cards)
    assert first.earlier_share is None


def test_all_dimensions_of_a_title_stay_in_place(spark):
    title = "Tray 20 x 30cm 500g with lid 10 x 15 cm pack of 6 blue"
    df = spark.createDataFrame([(title,)], "t string")
    kept, removed = df.select(
        strip_attributes(F.col("t"), F.lit(False)), strip_attributes(F.col("t"), F.lit(True))
    ).first()
    assert kept == "Tray 20 x 30cm with lid 10 x 15 cm blue"
    assert removed == "Tray with lid blue"


@pytest.mark.parametrize("label, pack, size", [
    ("6 x 330ml", "6 x", "330ml"), ("Size: 500g", None, "500g"), ("Pack of 4", "Pack of 4", None),
    ("500g", None, "500g"), ("12 pcs 1kg 3 pcs", "12 pcs", "1kg 3 pcs"),
])
def test_first_pack_phrase_leaves_the_size_label(spark, label, pack, size):
    df = spark.createDataFrame([(label,)], "l string")
    assert tuple(df.select(label_pack_phrase(F.col("l")), label_size_text(F.col("l"))).first()) == (pack, size)


def test_size_label_beats_title_for_size_and_pack_separately(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_listings.parquet").filter("source = 'C'").limit(1)
    titles = [("Tea 100g 2 pcs", "250g"), ("Tea 100g 2 pcs", "Pack of 4"), ("Tea 100g 2 pcs", "3 x 50g"), ("Tea 100g 2 pcs", None)]
    labels = spark.createDataFrame([(i, *t) for i, t in enumerate(titles)], "i int, product_name string, size_label string")
    made = raw.drop("product_name", "size_label").join(F.broadcast(labels))
    typed = clean_listings(made, spark.read.parquet(f"{odd}/dept_taxonomy.parquet"), "i")
    got = {r.i: (float(r.size_value), r.pack_count) for r in typed.collect()}
    assert got == {0: (250.0, 2), 1: (100.0, 4), 2: (50.0, 3), 3: (100.0, 2)}


def test_departments_are_learned_from_words(spark):
    """Made-up products of three departments, each with a word of its own."""
    kinds = {"BAKERY": "BREAD", "DAIRY": "MILK", "DRINKS": "JUICE"}
    rng = random.Random(3)
    keys = [(d, " ".join([word, *rng.sample("RED BLUE BIG SMALL FRESH OLD SWEET DARK".split(), 3), str(i)]))
            for d, word in kinds.items() for i in range(150)]
    hidden = {key: d for d, key in keys if rng.random() < 0.5}
    rows = [row(key, day, "1", None)[:11] + (None if key in hidden else d,) + row(key, day, "1", None)[12:]
            for d, key in keys for day in (1, 2)]
    history = spark.createDataFrame(rows, DDL)
    got = suggest_departments(history).collect()
    assert len(got) == len(hidden) and all(0 < r.confidence <= 1 for r in got)
    assert sum(r.department == hidden[r.match_key] for r in got) > 0.95 * len(hidden)
    none_known = suggest_departments(history.withColumn("department", F.lit(None).cast("string"))).first()
    assert (none_known.department, none_known.confidence) == (None, None)


def test_saved_extracts_are_loaded_once(spark):
    """Made-up extracts: a repeated line, one without a readable time, one without a
    name and one with a field too many."""
    header = "INGESTION_DATE\tPRODUCTNAME\tQUANTITY\tPRODUCTPRICE_ORIGINAL\tCATEGORY"
    tea = "2024-05-01 06:00:00 +0400\tGreen Tea 100g\tNone\tAED 1,299.00\tTea"
    lines = [header, tea, tea, "soon\tMilk\t 2L \t5\tDairy", "soon\t\t1L\t5\tDairy", tea + "\tmore"]
    staged = spark.createDataFrame([("stage/a.csv", i + 1, line) for i, line in enumerate(lines)], "path string, line_no int, line string")
    written = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("stage/a.csv", written)], "path string, modified_at timestamp")
    taxonomy = spark.createDataFrame([("C", " tea", "BEVERAGES")], "source string, category string, department string")
    history, rejected = fresh_dir(spark, "history"), fresh_dir(spark, "rejected")
    for folder in (rejected, fresh_dir(spark, "rejected")):
        got = clean_saved_extracts(staged, files, taxonomy, history, folder).withColumn("at", F.unix_seconds("ingested_at"))
        found = sorted((r.product_name, r.size_label, float(r.price_original), r.department, float(r.size_value), r.at) for r in got.collect())
        assert found == [
            ("Green Tea 100g", None, 1299.0, "BEVERAGES", 100.0, 1714528800), ("Milk", "2L", 5.0, None, 2.0, int(written.timestamp())),
        ]
    assert spark.read.parquet(rejected).count() == 1
