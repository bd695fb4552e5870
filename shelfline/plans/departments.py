"""Suggest departments for products whose category has no mapping rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.reports import PRODUCT, snapshot
from shelfline.session import small_side


def _words(match_key: Column) -> Column:
    return F.array_distinct(F.split(match_key, " "))


def suggest_departments(history: DataFrame) -> DataFrame:
    """The likeliest department of each product that has none, by the words of its
    match key (naive Bayes, each word counted once more than seen).

    It learns from the products with a department, each counted once however often
    it was loaded. ``confidence`` is the department's probability among all. Where
    no product has a department, both are null. Only the departments, a few dozen
    numbers, are attached to every product; words are joined.
    """
    products = history.groupBy(*PRODUCT).agg(F.collect_set("department").alias("departments"))
    known = products.select("match_key", F.explode("departments").alias("department"))
    still_open = products.filter(F.size("departments") == 0).select(*PRODUCT)

    seen = known.select("department", F.explode(_words(F.col("match_key"))).alias("word"))
    counts = seen.groupBy("word", "department").agg(F.count("*").alias("n"))
    by_word = counts.groupBy("word").agg(F.collect_list(F.struct("department", F.ln(F.col("n") + 1).alias("gain"))).alias("gains"))
    n_words = counts.agg(F.count_distinct("word").alias("n_words"))
    per_department = (
        known.groupBy("department").agg(F.count("*").alias("products"))
        .join(counts.groupBy("department").agg(F.sum("n").alias("total")), "department")
        .crossJoin(F.broadcast(n_words))
        .select("department", F.ln("products").alias("prior"), F.ln(F.col("total") + F.col("n_words")).alias("cost"))
    )
    departments = per_department.agg(F.collect_list(F.struct("department", "prior", "cost")).alias("all"))

    keys = still_open.select("match_key").distinct()
    gains = (
        keys.select("match_key", F.explode(_words(F.col("match_key"))).alias("word"))
        .join(small_side(by_word), "word").select("match_key", F.inline("gains"))
        .groupBy("match_key", "department").agg(F.sum("gain").alias("gain"))
        .groupBy("match_key").agg(F.map_from_entries(F.collect_list(F.struct("department", "gain"))).alias("gains"))
    )
    gain = lambda d: F.coalesce(F.try_element_at("gains", d["department"]), F.lit(0.0))
    scores = F.transform("all", lambda d: F.struct(
        (d["prior"] + gain(d) - F.size(_words(F.col("match_key"))) * d["cost"]).alias("score"),
        d["department"].alias("department"),
    ))
    best = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda total, d: total + F.exp(d["score"] - best["score"]))
    suggested = keys.join(gains, "match_key", "left").crossJoin(F.broadcast(departments)).withColumn("scores", scores).select(
        "match_key", best["department"].alias("department"), F.when(best.isNotNull(), 1 / odds).alias("confidence")
    )
    return still_open.join(suggested, "match_key").select(*PRODUCT, "department", "confidence")


def suggest_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_departments(snapshot(spark, tables_dir))
