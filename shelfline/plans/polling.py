"""Incremental load of polled jobs: records of new responses, then bookmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.bookmarks import BOOKMARK_FORMAT, bookmark_text
from shelfline.operators.versions import latest_version, write_version
from shelfline.session import fresh_dir, parse_utc, small_side, table
from shelfline.sources.responses import filter_live_responses

RECORD_COLUMNS = ("response_id", "job_name", "fetched_at", "record_pos", "sku", "qty")


def new_responses(responses: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Responses fetched after their job's bookmark; all of a job whose bookmark
    is missing or unreadable."""
    marks = bookmarks.select(
        F.col("name").alias("job_name"), parse_utc(F.col("last_update"), BOOKMARK_FORMAT).alias("_since")
    )
    late = F.col("_since").isNull() | (F.col("fetched_at") > F.col("_since"))
    return responses.join(small_side(marks), "job_name", "left").filter(late).drop("_since")


def response_records(responses: DataFrame) -> DataFrame:
    """One row for each JSON object in the top-level array ``rows`` of a response,
    with its position in the array. Values that aren't JSON integers are NULL."""
    rows = F.try_variant_get(F.try_parse_json("body"), "$.rows", "array<variant>")
    records = responses.select("response_id", "job_name", "fetched_at", F.posexplode(rows).alias("record_pos", "_record"))

    def whole(key: str) -> Column:
        value = F.try_variant_get("_record", f"$.{key}", "variant")
        return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get("_record", f"$.{key}", "bigint")).alias(key)

    return records.filter(F.schema_of_variant("_record").startswith("OBJECT")).select(
        *RECORD_COLUMNS[:4], whole("sku"), whole("qty")
    )


def load_job_records(responses: DataFrame, bookmark_root: str, records_path: str) -> DataFrame:
    """Append the records of each job's new live responses to the table at
    ``records_path``, then advance the bookmarks; returns the records loaded.

    Records are stored under the number of the bookmark version that selected
    them. A load that stopped before its bookmarks were written selects the same
    responses again and overwrites what it had stored, so nothing is lost or
    stored twice. Bookmarks cover responses that aren't live as well.
    """
    spark = responses.sparkSession
    version, bookmarks = latest_version(spark, bookmark_root)
    if bookmarks is None:
        bookmarks = spark.createDataFrame([], "name string, context string, last_update string")
    new = new_responses(responses, bookmarks)
    path = f"{records_path}/load={version + 1}"
    response_records(filter_live_responses(new, deadline=None)).write.mode("overwrite").parquet(path)
    newest = new.groupBy(F.col("job_name").alias("name")).agg(F.max("fetched_at").alias("_newest"))
    reached = newest.select("name", bookmark_text(F.col("_newest"), spark).alias("_reached"))
    if not reached.isEmpty():
        moved = bookmarks.join(reached, "name", "full_outer").select(
            "name", "context", F.coalesce("_reached", "last_update").alias("last_update")
        )
        write_version(moved, bookmark_root)
    return spark.read.parquet(path)


def load_job_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "polling")
    write_version(table(spark, tables_dir, "job_bookmarks"), f"{root}/bookmarks")
    return load_job_records(table(spark, tables_dir, "api_responses"), f"{root}/bookmarks", f"{root}/records")
