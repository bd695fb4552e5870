"""Rank documents for given texts by the words they share, over blocked posting lists."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfline.llm.common import written
from shelfline.llm.decontaminate import words_of
from shelfline.llm.tokens import ALPHANUMERIC, Words, find, mix, pieces
from shelfline.session import table

BEST = 10  # documents for each item
PLANES = 16  # that divide documents into regions
RUN = 2048  # documents whose posting lists are in memory at a time
BLOCK = 32  # documents in a block of a posting list
TERMS, ITEMS = 4096, 1024  # different terms and items that one pass looks for, about

INDEX = "doc_id long, n_terms long, region long, terms array<long>, counts array<long>"


def _regions(terms: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The region of each document: on which side of ``PLANES`` random planes its
    vector of word counts lies. Similar documents share the first planes."""
    region = np.zeros(len(first) - 1, np.int64)
    signs = mix(terms)
    total = np.zeros(len(terms) + 1)
    for plane in range(PLANES):
        side = (signs >> np.uint64(plane) & np.uint64(1)).astype(np.float64) * 2 - 1
        np.cumsum(side * np.sqrt(counts), out=total[1:])
        region = region * 2 + (total[first[1:]] > total[first[:-1]])
    return region


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different terms of each text and how often it holds them."""
    for batch in batches:
        for piece in pieces(batch.column(1)):
            words = Words(piece, ALPHANUMERIC)
            order = np.lexsort((words.hashes, words.row))
            terms, row = words.hashes[order], words.row[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(terms)))
            first = np.searchsorted(row[at], np.arange(len(piece) + 1))
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(piece.first_row, len(piece)).cast(pa.int64()),
                    pa.array(words.counts, pa.int64()),
                    pa.array(_regions(terms[at], counts, first)),
                    pa.ListArray.from_arrays(offsets, pa.array(terms[at].view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                ],
                ["doc_id", "n_terms", "region", "terms", "counts"],
            )


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The word counts of all documents, with similar documents side by side.

    Regions are spread over the cluster whole where they are small and split
    where they are large, so no task holds most documents.
    """
    vectors = docs.select(doc_id, text).mapInArrow(_vectors, INDEX).filter("n_terms > 0")
    return written(vectors.hint("rebalance", "region").sortWithinPartitions("region"), "index")


class Queries:
    """A block of items as a matrix: a row for each term, the rarest first, and a
    column for each item."""

    def __init__(self, items: list[tuple], frequency: dict[int, int], n_docs: int, n_words: int):
        self.names = [name for name, _ in items]
        self.n_docs, self.n_words = n_docs, n_words
        terms = sorted(frequency, key=lambda term: (frequency[term], term))
        place = {term: i for i, term in enumerate(terms)}
        self.terms = np.array(sorted(terms), np.int64)
        self.place = np.array([place[term] for term in sorted(terms)], np.int64)
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1))) for term in terms], np.int64
        )
        self.wanted = np.zeros((len(terms), len(items)))
        for column, (_, counts) in enumerate(items):
            for term, count in counts.items():
                if term in place:
                    self.wanted[place[term], column] = count
        #: For each term the items with it, and which terms, as common or more
        #: common, these items have.
        self.lists = []
        for term in range(len(terms)):
            own = np.flatnonzero(self.wanted[term])
            self.lists.append((own, term + np.flatnonzero(self.wanted[term:, own].any(axis=1))))


def _impacts(queries: Queries, docs: pa.RecordBatch) -> np.ndarray:
    """What each term adds to the score of each document: a row for each document."""
    lengths = docs.column("terms").value_lengths().to_numpy()
    row = np.repeat(np.arange(len(docs)), lengths)
    at, known = find(queries.terms, docs.column("terms").flatten().to_numpy())
    at, row = queries.place[at[known]], row[known]
    counts = docs.column("counts").flatten().to_numpy()[known]
    damping = 25 + 75 * docs.column("n_terms").to_numpy() * queries.n_docs // queries.n_words
    impacts = np.zeros((len(docs), len(queries.terms)))
    impacts[row, at] = queries.weights[at] * (10**9 * counts // (1000 * counts + 8 * damping[row]))
    return impacts


class Leaders:
    """The best documents of each item so far."""

    def __init__(self, queries: Queries):
        self.best: list[dict[int, int]] = [{} for _ in queries.names]
        self.least = np.ones(len(queries.names))  # score that a document needs

    def offer(self, item: int, docs: list[int], scores: list[int]) -> None:
        own = self.best[item]
        for doc, score in zip(docs, scores):
            own[doc] = max(score, own.get(doc, 0))
        if len(own) >= BEST:
            ranked = sorted(own.items(), key=lambda pair: (-pair[1], pair[0]))[:BEST]
            self.best[item] = dict(ranked)
            self.least[item] = ranked[-1][1]


def _search_run(queries: Queries, docs: pa.RecordBatch, leaders: Leaders) -> None:
    """Look through the posting lists of a run of documents, the rarest terms first.

    A block is a few similar documents of one list. Its summary is the largest
    impact of each term in it, so an item's score with the summary is a bound for
    all of them. Documents that hold a rarer term of the item were met in that
    term's list, so the bound leaves rarer terms out, and the lists of common
    terms fall away.
    """
    impacts = _impacts(queries, docs)
    ids = docs.column("doc_id").to_numpy()
    for term, (items, terms) in enumerate(queries.lists):
        posting = np.flatnonzero(impacts[:, term])
        if not len(posting):
            continue
        wanted = queries.wanted[np.ix_(terms, items)]
        summaries = np.maximum.reduceat(impacts[np.ix_(posting, terms)], np.arange(0, len(posting), BLOCK))
        # Sums of whole numbers are exact up to 2 ** 53; beyond it the margin covers rounding.
        open_blocks = summaries @ wanted * (1 + 2**-40) >= leaders.least[items]
        for column in np.flatnonzero(open_blocks.any(axis=0)):
            item = items[column]
            within = posting[np.repeat(open_blocks[:, column], BLOCK)[: len(posting)]]
            own = np.flatnonzero(queries.wanted[:, item])
            scores = impacts[np.ix_(within, own)].astype(np.int64) @ queries.wanted[own, item].astype(np.int64)
            good = scores >= leaders.least[item]
            if good.any():
                leaders.offer(item, ids[within[good]].tolist(), scores[good].tolist())


def _search(queries: Queries, id_type: pa.DataType) -> Callable:
    run = max(BLOCK, RUN * TERMS // max(TERMS, len(queries.terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(queries)
        for batch in batches:
            for start in range(0, len(batch), run):
                _search_run(queries, batch.slice(start, run), leaders)
        found = [(queries.names[i], doc, score) for i, own in enumerate(leaders.best) for doc, score in own.items()]
        columns = list(zip(*found)) or [(), (), ()]
        types = [id_type, pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["item_id", "doc_id", "score"])

    return search


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The different items with their terms, in blocks of a bounded number of terms."""
    block, terms = [], set()
    for name, content in items.select(item_id, text).filter(F.col(text).isNotNull()).distinct().toLocalIterator():
        counts = Counter(words_of(content).view(np.int64).tolist())
        if block and (len(terms) + len(counts) > TERMS or len(block) == ITEMS):
            yield block
            block, terms = [], set()
        block.append((name, counts))
        terms.update(counts)
    if block:
        yield block


def rank_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ten best documents for each item: ``item_id``, ``rank``, ``doc_id`` and
    ``score``.

    Terms are runs of letters and digits, with A-Z lower-cased. A document scores
    for each term of the item: more for rare terms and repeated ones, less if it
    is long. Documents without a term of the item aren't listed, equal scores are
    ordered by id. Null and empty texts on either side match nothing. An id with
    several texts counts once, with its best score; other columns don't matter.

    The word counts of all documents are written once, similar ones side by side.
    Items are looked for in blocks of bounded size, each in one pass over the
    counts; only the best documents of each task are compared across tasks.
    """
    index = index_documents(docs, doc_id, text)
    n_docs, n_words = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    name = items.schema[item_id].dataType
    schema = f"item_id {name.simpleString()}, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items, item_id, item_text):
        terms = sorted(set().union(*[counts for _, counts in block]))
        wanted = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"term": pa.array(terms, pa.int64())})))
        held = index.select(F.explode("terms").alias("term")).join(wanted, "term").groupBy("term").count()
        queries = Queries(block, {term: n for term, n in held.collect()}, n_docs, n_words)
        found = found.union(index.mapInArrow(_search(queries, to_arrow_type(name)), schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    scores = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    return scores.select("item_id", F.row_number().over(best).alias("rank"), "doc_id", "score").filter(F.col("rank") <= BEST)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
