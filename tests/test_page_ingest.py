"""The page ingest: the same table however pages are split into files, and a
load report with known counts on a small made-up crawl."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from shelfline.session import fresh_dir, table
from shelfline.streaming import jobs as streaming

PAGES = "page_id long, source string, url string, final_url string, page_no int, run_id string, fetched_at timestamp, html string"
SHOP = "https://shop.example/tea"


def card(name, price="AED 2.00"):
    return f'<div class="prod-card s-wrap"><div class="prod-info"><p class="prod-name">{name}</p></div><p class="prod-price">{price}</p></div>'


def page(number, *names, run="run-20240501-S", back=False, base=SHOP, hour=3):
    """A made-up page of a numbered listing; ``back`` marks one that landed on page 1."""
    url = base if number == 1 else f"{base}?page={number}"
    at = dt.datetime(2024, 5, 1, hour, number, tzinfo=dt.timezone.utc)
    return (number + 100 * hour, "S", url, base if back else url + "#", number, run, at, "".join(map(card, names)))


@pytest.fixture(scope="module")
def shop(spark):
    manifest = spark.createDataFrame([("S", "Tea", SHOP + "?sort=popular")], "source string, category string, url string")
    taxonomy = spark.createDataFrame([("S", "tea", "BEVERAGES")], "source string, category string, department string")
    variants = spark.createDataFrame([], "product_url string, variant_pos int, fetched_at timestamp, html string")
    return variants, manifest, taxonomy


def crawl():
    return [
        page(1, "Green Tea 100g", "Mint Tea"), page(2, "Black Tea"), page(3, "Rose Tea"),
        page(4, "Green Tea 100g", back=True), page(5, "Stray"),
        page(1, "Green Tea 100g", "Mint Tea", "Mint Tea", run="run-20240502-S", hour=5),
        page(2, "Elsewhere", base="https://other.example/x", run="run-20240502-S", hour=6),
        page(1, run="run-20240503-S", hour=7),
    ]


def streamed(spark, shop, folders):
    """The table after the files of each list have come, one run of the stream each."""
    root = fresh_dir(spark, "stream")
    for i, pages in enumerate(folders):
        for j, own in enumerate(pages):
            spark.createDataFrame(own, PAGES).coalesce(1).write.parquet(f"{root}/inbox/{i}-{j}")
        stream = (spark.readStream.schema(PAGES).option("recursiveFileLookup", True)
                  .option("maxFilesPerTrigger", 3).parquet(f"{root}/inbox"))
        streaming.run_page_ingest(stream, *shop, f"{root}/snapshot", f"{root}/checkpoint")
    return Counter(map(tuple, spark.read.parquet(f"{root}/snapshot").collect()))


def test_files_do_not_matter(spark, shop):
    whole = streamed(spark, shop, [[crawl()]])
    assert {row[1] for row in whole} == {"Green Tea 100g", "Mint Tea", "Black Tea", "Rose Tea"}
    assert set(whole.values()) == {1} and len(whole) == 6
    last_first = [[row] for row in reversed(crawl())]
    assert streamed(spark, shop, [last_first[:5], last_first[5:]]) == whole


def test_counts_of_a_table_of_several_files(spark):
    rows = [("S", "run-20240502-S", "Tea", dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc)) for day in (1, 2, 2, 3)]
    listings = spark.createDataFrame(rows, "source string, run_id string, category string, scraped_at timestamp")
    root = fresh_dir(spark, "tables")
    for files in (1, 3):
        listings.repartition(files).write.parquet(f"{root}/{files}/raw_listings.parquet")
        counts = streaming.stream_category_counts_job(spark, f"{root}/{files}")
        assert [tuple(r) for r in counts.collect()] == [("S", "run-20240502-S", "Tea", 4, 1)]


def test_pages_of_a_table_of_several_files(spark, shop):
    root = fresh_dir(spark, "tables")
    for files in (1, 3):
        tables = {"fetched_pages": spark.createDataFrame(crawl(), PAGES).repartition(files)}
        tables |= zip(("variant_pages", "category_manifest", "dept_taxonomy"), shop)
        for name, rows in tables.items():
            rows.write.parquet(f"{root}/{files}/{name}.parquet")
        loaded = streaming.stream_ingest_pages_job(spark, f"{root}/{files}").collect()
        assert len(loaded) == 6
        assert {row["product_name"] for row in loaded} == {"Green Tea 100g", "Mint Tea", "Black Tea", "Rose Tea"}
