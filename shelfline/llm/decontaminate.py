"""Find benchmark passages in training texts by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.common import written
from shelfline.llm.tokens import ALPHANUMERIC, Piece, Words, combine, find, pieces
from shelfline.session import table

SPAN = 10  # words that must be shared
GRAM = 5  # words in a fingerprint; each shared span holds SPAN - GRAM + 1 of them
BLOCK_BYTES = 4 << 20  # of benchmark text that one pass over the documents looks for

SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
ADDED = "n_words long, _spans array<struct<first: long, last: long>>, _items array<string>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` consecutive hashes the smallest, its fingerprint."""
    size = len(grams) - window + 1
    least = grams[:size].copy()
    for i in range(1, window):
        np.minimum(least, grams[i : i + size], out=least)
    return least


class Index:
    """Spans of a block of benchmark items, by length, and their fingerprints.

    An item of fewer words than a span is looked for as a whole.
    """

    def __init__(self, items: list[tuple[str, str]]):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        spans: dict[int, dict[int, set[int]]] = {}
        prints = set()
        for name, text in items:
            hashes = words_of(text)
            length = min(SPAN, len(hashes))
            if length:
                own = spans.setdefault(length, {})
                for span in combine(hashes, length).tolist():
                    own.setdefault(span, set()).add(number[name])
            if length == SPAN:
                prints.update(winnow(combine(hashes, GRAM), SPAN - GRAM + 1).tolist())
        self.prints = np.array(sorted(prints), np.uint64)
        self.spans = {
            n: (np.array(sorted(own), np.uint64), [sorted(own[s]) for s in sorted(own)])
            for n, own in spans.items()
        }

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Each span found: its first word, its length and the items with it."""
        for length, (known, items) in self.spans.items():
            starts = self._candidates(words, length)
            at, found = find(known, combine(words.hashes, length, starts))
            for start, i in zip(starts[found].tolist(), at[found].tolist()):
                yield start, length, items[i]

    def _candidates(self, words: Words, length: int) -> np.ndarray:
        """First words of the spans that may be in the benchmark: those with one
        of its fingerprints, and all if they are shorter than ``SPAN``."""
        size = max(0, len(words.starts) - length + 1)
        possible = np.ones(size, bool)
        if length == SPAN and size:
            least = winnow(combine(words.hashes, GRAM), SPAN - GRAM + 1)
            new = np.ones(size, bool)
            new[1:] = least[1:] != least[:-1]
            runs = np.flatnonzero(new)
            _, shared = find(self.prints, least[runs])
            possible = np.repeat(shared, np.diff(np.append(runs, size)))
        starts = np.flatnonzero(possible)
        return starts[words.row[starts] == words.row[starts + length - 1]]


def words_of(text: str) -> np.ndarray:
    """Hashes of the words of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(Piece(0, data, np.array([0, len(data)])), ALPHANUMERIC).hashes


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order of their first word, with those that meet made one."""
    merged: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(last, merged[-1]["last"])
        else:
            merged.append({"first": first, "last": last})
    return merged


def _search(index: Index, text: str) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for piece in pieces(batch.column(text)):
                words = Words(piece, ALPHANUMERIC)
                own: dict[int, tuple[list, set]] = {}
                for start, length, found in index.hits(words):
                    row = int(words.row[start])
                    first = start - int(words.first[row])
                    in_row = own.setdefault(row, ([], set()))
                    in_row[0].append((first, first + length - 1))
                    in_row[1].update(found)
                counts.extend(words.counts.tolist())
                for row in range(len(piece)):
                    at, names = own.get(row, ((), ()))
                    spans.append(_merged(at))
                    items.append([index.names[i] for i in sorted(names)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()),
                 pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                [*batch.schema.names, "n_words", "_spans", "_items"],
            )

    return search


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Index]:
    """The benchmark in blocks of bounded size; one block even if it is empty."""
    items, size = [], 0
    rows = benchmark.filter(F.col(text).isNotNull())
    for name, content in rows.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        if size > BLOCK_BYTES:
            yield Index(items)
            items, size = [], 0
        items.append((name, content))
        size += len(content)
    yield Index(items)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add what each document shares with benchmark items.

    Words are runs of letters and digits, with A-Z lower-cased. A passage is a
    run of ten words of an item, or all words of a shorter one. New columns:
    ``n_words``, ``spans`` (first and last word of each run of words inside
    passages; blocks of a large benchmark give spans of their own, which may
    overlap) and ``items`` (ids, as text, of the items they come from). A null
    text has no words; an item without an id is named by the empty text. Columns
    of these names that ``docs`` already has are replaced.

    Of each ten words, documents and items keep the smallest hash of five as a
    fingerprint, so a shared passage always shares one. Only passages around
    shared fingerprints are compared in full. The documents are read where they
    lie and never shuffled. A benchmark beyond ``BLOCK_BYTES`` is looked for
    block by block, with the documents written in between.
    """
    result = docs.drop("n_words", "spans", "items", "_spans", "_items")
    columns = result.columns
    for i, index in enumerate(_blocks(benchmark, item_id, item_text)):
        source = written(result, "passages") if i else result
        schema = StructType([*source.drop("n_words").schema, *StructType.fromDDL(ADDED)])
        found = source.drop("n_words").mapInArrow(_search(index, text), schema)
        joined = {
            name: F.array_distinct(F.concat(name, f"_{name}")) if i else F.col(f"_{name}")
            for name in ("spans", "items")
        }
        result = found.withColumns(joined).drop("_spans", "_items")
    return result.select(*columns, "n_words", "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    return find_passages(docs, benchmark, text).filter(F.size("spans") == 0).select(docs.columns)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_passages(
        table(spark, tables_dir, "documents").select("doc_id", "text"),
        table(spark, tables_dir, "benchmark"),
    )
    inside = F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))
    n_hit = F.size(F.array_distinct(F.flatten(inside))).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
