"""Streaming jobs over files arriving in a folder.

Both use ``foreachBatch`` writes that are idempotent per micro-batch, so a
batch replayed after a failure (same batch id, same files) leaves the
result unchanged, and a checkpoint so that a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfline.functions.dates import zoned_text
from shelfline.operators.audit import with_late_flag
from shelfline.operators.conform import RAW_COLUMNS
from shelfline.operators.tables import read_table
from shelfline.plans.cleaning import SNAPSHOT_COLUMNS, clean_listings, project_source
from shelfline.plans.ingest import cut_numbered, pages_to_listings
from shelfline.profiles import STAMP_ZONE
from shelfline.session import dealt_by, fresh_dir, small_side, table, utc_wall
from shelfline.sources.pages import base_url

COUNT_KEYS = ("source", "run_id", "category")


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` as a stream, be it
    one file or a folder of files. Spark streams from a single file only if its
    path is a pattern, so the ending is written as one."""
    reader = spark.readStream.schema(table(spark, tables_dir, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(f"{tables_dir.rstrip('/')}/{name}.{{parquet}}")


def category_counts_stream(listings: DataFrame) -> DataFrame:
    """Running rows and late rows per source, run and category."""
    return with_late_flag(listings).groupBy(*COUNT_KEYS).agg(
        F.count("*").alias("rows"), F.count_if("late").alias("late_rows")
    )


def run_category_counts(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Run the counts to completion of the available input.  Each
    micro-batch writes the groups it changed into its own partition
    (``batch_id=<n>``, overwritten on replay); readers take each group's
    row from the latest batch."""

    def write(updated: DataFrame, batch_id: int) -> None:
        (updated.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(result_path))

    q = (
        category_counts_stream(stream).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def read_category_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Current counts: per group, the row of its latest micro-batch."""
    updates = read_table(spark, result_path)
    latest = updates.groupBy(*COUNT_KEYS).agg(F.max(F.struct("batch_id", "rows", "late_rows")).alias("r"))
    return latest.select(*COUNT_KEYS, F.col("r.rows").alias("rows"), F.col("r.late_rows").alias("late_rows"))


def compact_category_counts(spark: SparkSession, result_path: str, out_path: str) -> DataFrame:
    """Write the current counts as a result folder with a single batch
    partition (the latest batch id) at the new ``out_path``; nothing is
    deleted.  Restarting the stream from its checkpoint with ``out_path``
    as its result folder continues from there, since later batches carry
    higher ids and readers take each group's latest batch."""
    latest = read_table(spark, result_path).agg(F.max("batch_id")).first()[0]
    current = read_category_counts(spark, result_path).withColumn("batch_id", F.lit(latest))
    current.write.mode("errorifexists").partitionBy("batch_id").parquet(out_path)
    return read_category_counts(spark, out_path)


def stream_category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = table_stream(spark, tables_dir, "raw_listings")
    root = fresh_dir(spark, "category_counts_stream")
    run_category_counts(stream, f"{root}/result", f"{root}/checkpoint")
    return read_category_counts(spark, f"{root}/result")


CRAWL = ("run_id", "listing_url")


def run_page_ingest(
    pages: DataFrame, variant_pages: DataFrame, manifest: DataFrame, taxonomy: DataFrame,
    snapshot_path: str, checkpoint: str,
) -> None:
    """Continuous ingest of archived pages into a snapshot table that holds one
    partition for each crawl run.

    Where a numbered listing ends is known only once its pages are there, and
    they may come in any order and number of files. So each micro-batch keeps
    its pages' raw listings and landing places beside the checkpoint, by run,
    and then writes the runs it touched anew from all that has come of them.
    The stamp is the run's latest fetch. The table is the same however the pages
    are split into files, and replaying a batch changes nothing. Each page is
    parsed once; runs without new pages aren't read.
    """
    seen = f"{checkpoint}-runs"

    def keep(df: DataFrame, part: str, batch_id: int) -> None:
        (dealt_by(df, ["run_id"]).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id").parquet(f"{seen}/{part}"))

    def load(batch_pages: DataFrame, batch_id: int) -> None:
        spark = batch_pages.sparkSession
        runs = [r[0] for r in batch_pages.select("run_id").distinct().collect()]
        if not runs:
            return
        placed = batch_pages.withColumn("listing_url", base_url(F.col("url")))
        keep(placed.select(*CRAWL, "source", "page_no", "url", "final_url", "fetched_at"), "pages", batch_id)
        listings = pages_to_listings(placed, variant_pages, manifest, ("listing_url", "page_no"))
        keep(listings, "listings", batch_id)

        def kept(part: str, like: DataFrame) -> DataFrame:
            schema = StructType([*like.schema.fields, StructField("batch_id", LongType())])
            return spark.read.schema(schema).parquet(f"{seen}/{part}").filter(F.col("run_id").isin(runs))

        come = kept("pages", placed.select(*CRAWL, "source", "page_no", "url", "final_url", "fetched_at"))
        numbers = cut_numbered(come).select("source", *CRAWL, "page_no").distinct()
        latest = come.groupBy("run_id").agg(utc_wall(F.max("fetched_at"), spark).alias("_latest"))
        whole = kept("listings", listings).join(numbers, ["source", *CRAWL, "page_no"], "left_semi")
        cleaned = project_source(clean_listings(whole.select(*RAW_COLUMNS), taxonomy), "run_id")
        stamped = cleaned.join(small_side(latest), "run_id").withColumn(
            "ingestion_date", zoned_text(F.col("_latest"), STAMP_ZONE)
        )
        rows = stamped.select(*SNAPSHOT_COLUMNS, "ingestion_date", "run_id").distinct()
        aside = fresh_dir(spark, "batch")
        rows.write.parquet(aside)
        (dealt_by(spark.read.parquet(aside), ["run_id"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(snapshot_path))

    q = (
        pages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def stream_ingest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = table_stream(spark, tables_dir, "fetched_pages")
    root = fresh_dir(spark, "page_ingest_stream")
    run_page_ingest(
        pages, table(spark, tables_dir, "variant_pages"), table(spark, tables_dir, "category_manifest"),
        table(spark, tables_dir, "dept_taxonomy"), f"{root}/snapshot", f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/snapshot").select(*SNAPSHOT_COLUMNS, "ingestion_date")
