"""Stored responses of polled jobs: keep the ones that still carry data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table

NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def truthy(v: Column) -> Column:
    """JSON truthiness: true, non-zero numbers, non-empty strings, arrays
    and objects are true; false, 0, '', null, [] and {} are false."""
    t = F.schema_of_variant(v)
    numeric = F.lit(False)
    for p in NUMERIC_PREFIXES:
        numeric = numeric | t.startswith(p)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(numeric, F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.variant_get(v, "$", "string")) > 0)
        .otherwise(~F.to_json(v).isin("[]", "{}"))
    )


def record_present(r: Column) -> Column:
    """A record field passes when missing or of another type, or when a
    string with a non-blank character, or a non-empty array or object."""
    t = F.schema_of_variant(r)
    return (
        F.when(r.isNull(), F.lit(True))
        .when(t == "STRING", F.variant_get(r, "$", "string").rlike(r"[^\s\p{Z}]"))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), ~F.to_json(r).isin("[]", "{}"))
        .otherwise(F.lit(True))
    )


def filter_live_responses(
    responses: DataFrame, record_field: str = "rows",
    deadline: datetime | None = datetime(2024, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Responses whose body is a JSON object with a truthy result flag
    ('Result' when present, even as null, else 'result'; keys are
    case-sensitive), a record field that still holds data, and a fetch time
    not after the deadline, if there is one."""
    v = F.try_parse_json(F.col("body"))
    in_time = F.lit(True) if deadline is None else F.col("fetched_at") <= F.lit(deadline)
    df = responses.filter(in_time).withColumn("v", v)
    df = df.filter(F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    upper = F.variant_get(F.col("v"), "$.Result", "variant")
    lower = F.variant_get(F.col("v"), "$.result", "variant")
    flag = F.when(upper.isNotNull(), upper).otherwise(lower)
    record = F.variant_get(F.col("v"), f"$.{record_field}", "variant")
    return df.filter(flag.isNotNull() & truthy(flag) & record_present(record)).drop("v")


def filter_live_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = table(spark, tables_dir, "api_responses")
    return filter_live_responses(responses).select("response_id", "job_name", "fetched_at")
