"""How far the sources of a corpus differ in the words they use, per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import written
from shelfline.llm.tokens import Words, pieces
from shelfline.session import small_side, table

MIN_DOCS = 30  # of its language that must hold a term
SMOOTHING = 5  # added to each term's count
SCALE = 10**9  # probabilities are whole numbers of this fraction, plus one
LEADING = 50  # terms listed for each source
VOCABULARY = 1 << 20  # terms that one vectorizer holds, about
SLICES = 256  # of all terms, one of which is counted to estimate their number
WORDS_HELD = 1 << 21  # words that a task gathers before it lists their terms

#: Bytes of words made of ASCII letters and all characters above ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])

GROUP = ["lang", "source"]
LISTS = "lang string, source string, times long, terms array<string>"


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of terms, each made from many texts, so that a word they repeat is
    sent on a few times only."""
    held, size = [], 0
    for batch in batches:
        for piece in pieces(batch.column("text")):
            words = Words(piece, LETTERS)
            ends = np.cumsum(words.ends - words.starts)
            letters = words.folded[LETTERS[piece.data]]
            terms = pa.LargeStringArray.from_buffers(
                len(ends), pa.py_buffer(np.append(0, ends)), pa.py_buffer(letters)
            )
            held.append((batch.slice(piece.first_row, len(piece)).select(GROUP), words.counts, terms))
            size += max(len(terms), len(piece), len(piece.data) // 8)  # texts without words take room as well
            if size >= WORDS_HELD:
                yield from _lists(*zip(*held))
                held, size = [], 0
    if held:
        yield from _lists(*zip(*held))


def _lists(texts: tuple, counts: tuple, terms: tuple) -> Iterator[pa.RecordBatch]:
    """The terms that a source uses ``times`` times in these texts and, without
    a source, those that ``times`` texts of a language hold."""
    lang, source = (
        pa.chunked_array([own.column(n) for own in texts]).combine_chunks().dictionary_encode() for n in GROUP
    )
    words = pa.concat_arrays(terms).dictionary_encode()
    n, n_sources = max(len(words.dictionary), 1), len(source.dictionary)
    langs = lang.indices.to_numpy().astype(np.int64)
    groups = langs * n_sources + source.indices.to_numpy()
    row = np.repeat(np.arange(len(langs)), np.concatenate(counts))
    word = words.indices.to_numpy()

    def listed(keys: np.ndarray, of_lang: int, sources: pa.Array) -> pa.RecordBatch:
        """A list for each group and number of times that its keys occur. Terms have
        their language in front, so that one vocabulary keeps languages apart."""
        used, times = np.unique(keys, return_counts=True)
        order = np.lexsort((times, used // n))
        group, own, times = used[order] // n, used[order] % n, times[order]
        starts = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(times, prepend=0) != 0))
        prefix = lang.dictionary.cast(pa.large_string()).take(pa.array(group // of_lang))
        blank = pa.scalar(" ", pa.large_string())
        named = pc.binary_join_element_wise(prefix, words.dictionary.take(pa.array(own)), blank)
        first = group[starts]
        return pa.RecordBatch.from_arrays(
            [
                lang.dictionary.take(pa.array(first // of_lang)), sources.take(pa.array(first % of_lang)),
                pa.array(times[starts], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(starts, len(own)), pa.int32()), named.cast(pa.string())),
            ],
            [*GROUP, "times", "terms"],
        )

    yield listed(groups[row] * n + word, n_sources, source.dictionary)
    in_text, _ = np.unique(row * n + word, return_counts=True)
    yield listed(langs[in_text // n] * n + in_text % n, 1, pa.nulls(1, pa.string()))


def _parts(lists: DataFrame) -> int:
    """Into how many vocabularies of bounded size the terms are dealt. All
    occurrences of one term in ``SLICES`` are counted for it."""
    terms = lists.filter("source is not null").select("times", F.explode("terms").alias("term"))
    frequent = (
        terms.filter(F.pmod(F.xxhash64("term"), F.lit(SLICES)) == 0)
        .groupBy("term").agg(F.sum("times").alias("count")).filter(F.col("count") >= MIN_DOCS).count()
    )
    return 1 + frequent * SLICES // VOCABULARY


def _vector_sums(lists: DataFrame) -> DataFrame:
    """Sum the count vectors of the texts of each source: ``lang``, ``source``,
    ``term`` and ``count``, for the terms that enough texts hold."""
    spark = lists.sparkSession
    held = lists.filter("source is null").select("times", F.explode("terms").alias("term"))
    frequent = held.groupBy("term").agg(F.sum("times").alias("texts")).filter(F.col("texts") >= MIN_DOCS)
    # A vocabulary can't be empty: this term, which no text has, is always in it.
    vocabulary = ["", *frequent.select("term").toArrow().column("term").to_pylist()]
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="vector")
    names = pa.table({"index": pa.array(range(len(vocabulary)), pa.int32()), "name": vocabulary})
    vectors = model.transform(lists.filter("source is not null")).select(
        *GROUP, "times", F.unwrap_udt("vector").alias("vector")
    )
    sums = (
        vectors.select(*GROUP, "times", F.inline(F.arrays_zip("vector.indices", "vector.values")))
        .toDF(*GROUP, "times", "index", "value")
        .groupBy(*GROUP, "index")
        .agg(F.sum(F.col("value").cast("long") * F.col("times")).alias("count"))
    )
    return sums.join(spark.createDataFrame(names), "index").select(
        *GROUP, F.substring_index("name", " ", -1).alias("term"), "count"
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each source uses each term that at least ``MIN_DOCS`` texts of
    the language hold; ``docs`` has ``lang``, ``source`` and ``text``."""
    lists = written(docs.select(*GROUP, "text").mapInArrow(_term_lists, LISTS), "term-lists")
    parts = _parts(lists)
    sums = []
    for part in range(parts):
        own = lists
        if parts > 1:
            dealt = F.filter("terms", lambda term: F.pmod(F.xxhash64(term), F.lit(parts)) == part)
            own = lists.withColumn("terms", dealt)
        sums.append(written(_vector_sums(own), "term-counts"))
    counts = sums[0]
    for more in sums[1:]:
        counts = counts.union(more)
    return counts


def probability(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, as a whole number. Decimals keep the product
    exact for counts of any size."""
    whole = "decimal(20, 0)"
    share = F.call_function(
        "div", F.lit(SCALE).cast("decimal(10, 0)") * (count + SMOOTHING).cast(whole),
        (total + SMOOTHING * terms).cast(whole),
    )
    return F.when(terms > 0, 1 + share)


def _other(df: DataFrame, keys: list[str], *names: str) -> DataFrame:
    """The same columns for the second source of a pair."""
    return df.select(*keys, *[F.col(n).alias(f"other_{n}") for n in names])


def source_distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum over all terms of the difference between two sources' shares:
    ``lang``, ``source``, ``other_source`` and ``value``.

    Only terms that a source uses are stored; all others have its share
    ``rest``. So the sum starts from all terms at their rest. Terms of one
    source alone are added through the few different shares they have, and
    those that both use are corrected in a join on the term.
    """
    other = small_side(_other(groups, ["lang"], "source", "rest", "present"))
    differ = F.col("source") != F.col("other_source")
    pairs = groups.join(other, "lang").filter(differ)
    rests = F.abs(F.col("rest") - F.col("other_rest"))
    unused = pairs.select(
        *GROUP, "other_source",
        F.coalesce(rests * (F.col("terms") - F.col("present") - F.col("other_present")), F.lit(0)).alias("value"),
    )
    shares = used.groupBy(*GROUP, "share").agg(F.count("*").alias("n"))
    alone = (
        shares.join(other, "lang").filter(differ)
        .groupBy(*GROUP, "other_source")
        .agg(F.sum(F.col("n") * F.abs(F.col("share") - F.col("other_rest"))).alias("value"))
    )
    back = alone.select("lang", F.col("other_source").alias("source"), F.col("source").alias("other_source"), "value")
    share, theirs = F.col("share"), F.col("other_share")
    correction = (
        F.abs(share - theirs) - F.abs(share - F.col("other_rest")) - F.abs(theirs - F.col("rest")) + rests
    )
    both = (
        used.join(_other(used, ["lang", "term"], "source", "share", "rest"), ["lang", "term"])
        .filter(differ)
        .groupBy(*GROUP, "other_source").agg(F.sum(correction).alias("value"))
    )
    parts = unused.union(alone).union(back).union(both)
    return parts.groupBy(*GROUP, "other_source").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", leading: int = LEADING
) -> DataFrame:
    """Compare the words of the sources of each language.

    Terms are runs of letters with A-Z lower-cased; those that at least 30 texts
    of a language hold count. A null text, language or source is taken as empty,
    other columns don't matter, and repeated rows count each time. A source
    without any such term is compared as well; an empty table gives no rows.

    For each source, ``part`` says what a row is: ``pair`` has the distance to
    another source (``item``), and ``term`` one of the terms that the source uses
    more than its language does. ``rank`` orders each part by ``value``.

    The vocabulary of one vectorizer is held by the driver and every executor,
    so terms are dealt over as many vectorizers as keep it near ``VOCABULARY``.
    """
    texts = docs.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    )
    counts = count_terms(texts)
    by_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    lang_sizes = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    sizes = counts.groupBy(*GROUP).agg(F.count("*").alias("present"), F.sum("count").alias("total"))
    zero = {n: F.coalesce(n, F.lit(0)) for n in ("present", "total", "terms", "lang_total")}
    groups = texts.select(*GROUP).distinct().join(sizes, GROUP, "left").join(lang_sizes, "lang", "left")
    groups = written(
        groups.withColumns(zero).withColumn("rest", probability(F.lit(0), F.col("total"), F.col("terms"))),
        "sources",
    )
    used = written(
        counts.join(by_lang, ["lang", "term"]).join(small_side(groups), GROUP).select(
            *GROUP, "term", "rest",
            probability(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
            probability(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        ),
        "shares",
    )
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_distances(used, groups).select(
        *GROUP, F.lit("pair").alias("part"), F.col("other_source").alias("item"), "value"
    )
    terms = used.filter("share > lang_share").select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).filter(F.col("rank") <= leading))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, and by which words."""
    return audit_sources(table(spark, tables_dir, "documents"))
