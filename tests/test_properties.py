"""Properties of the cleaning chain and the snapshot load on generated
input, and checks on the physical plans the jobs compile to."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions import text as T
from shelfline.operators.conform import RAW_COLUMNS
from shelfline.plans.cleaning import clean_listings
from shelfline.session import table

# Made-up title material: listing words, units, pack phrases, accents, Arabic
# script, no-break spaces, control characters and their backslash spellings.
PIECES = ["Tea", "Milk", "Northmart", "500g", "1.5L", "6 x 330ml", "330ml x 4", "1-2kg", "500g+1L",
          "12oz", "3 Gallon", "90kcal", "x 4", "3+1", "Pack of 6", "12 pcs", "2 x 10pcs", "2 x 3 x 4",
          "6s", "20 Tea Bags", "30 x 20cm", "30cm x 20cm", "size 4", "Stage 2", "100%", "Crème",
          "Åsgård", "حليب", " ", "\t", "\n", "\\t", "'", ",", "-", "0", "None", "nan", "",
          "99999999999999999999", "1e5", ".5", "x", "X"]
fragment = st.one_of(st.sampled_from(PIECES), st.text(max_size=6))
title = st.lists(fragment, max_size=8).map(" ".join)
price = st.one_of(st.none(), st.sampled_from(["AED 12.50", "AED 1,299.00", "AED 12", "  AED 3.10 ", "None",
                                               "nan", "", "AED", "AED 99999999999.999"]), st.text(max_size=8))
label = st.one_of(st.none(), st.sampled_from(["Size: 250g", "Size: 6 x 330ml", "Approx. 2kg", "12 Pieces",
                                               "Pack of 4", "30 Tea Bags", "Size: 90kcal", ""]), title)
listing = st.tuples(st.sampled_from(["C", "L", "S", "Q"]), st.sampled_from(["Tea", "tea ", "Soft Drinks"]),
                    st.one_of(st.none(), title), price, price, label)

RAW_DDL = ", ".join(f"{c} {'timestamp' if c == 'scraped_at' else 'string'}" for c in RAW_COLUMNS)
STAMP = dt.datetime(2024, 5, 1, 3, 0, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck),
               phases=[Phase.explicit, Phase.reuse, Phase.generate])


def raw_frame(spark, rows):
    full = [(s, c, n, po, pd_, lab, " UAE ", None, "run-20240501-C", STAMP) for s, c, n, po, pd_, lab in rows]
    return spark.createDataFrame(full, RAW_DDL)


def taxonomy(spark):
    return spark.createDataFrame([("C", "Tea", "BEVERAGES"), ("S", "Soft Drinks", "BEVERAGES")],
                                 "source string, category string, department string")


@SLOW
@given(st.lists(listing, min_size=1, max_size=60))
def test_cleaning_never_raises_and_ignores_partitioning(spark, rows):
    raw = raw_frame(spark, rows)
    one = Counter(repr(r) for r in clean_listings(raw.repartition(1), taxonomy(spark)).collect())
    many = Counter(repr(r) for r in clean_listings(raw.repartition(7), taxonomy(spark)).collect())
    assert one == many


@SLOW
@given(st.lists(title, min_size=1, max_size=60))
def test_text_cleaners_are_idempotent(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    for fn in (T.fold_ascii, T.strip_control_chars, T.collapse_ws):
        once = df.select(fn(F.col("t")).alias("t"))
        twice = once.select(fn(F.col("t")).alias("t"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()], fn.__name__
    for source in ("C", "S"):
        once = df.select(T.clean_title(F.col("t"), F.lit(source)).alias("t"))
        twice = once.select(T.clean_title(F.col("t"), F.lit(source)).alias("t"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()], source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_no_python_and_no_shuffle(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = table(spark, base, "raw_listings").repartition(8)
    plan = plan_text(clean_listings(raw, table(spark, base, "dept_taxonomy")))
    after_input = plan.split("Exchange RoundRobinPartitioning")[0]
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan
    assert "hashpartitioning" not in after_input
    assert "BroadcastHashJoin" in plan
