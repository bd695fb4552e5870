"""Near-duplicate documents by HyperMinHash signatures, checked on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import holding, written
from shelfline.llm.tokens import BASE, VISIBLE, Piece, Words, combine, mix, pieces
from shelfline.session import table

SHINGLE = 5  # words
SIMILARITY = 0.75  # of two linked sets: shared shingles over all shingles
BUCKETS = 128
BUCKET_BITS = 7
MANTISSA = 10  # bits kept after the leading one of a bucket's smallest hash
BAND = 4  # buckets whose smallest hashes must all agree to bring two documents together
EMPTY = 0xFFFF
NO_HASH = np.uint64((1 << 64) - 1)  # the smallest hash of an empty bucket
NEIGHBOURS = 1  # next documents in a band's order with which each is compared first
TEXT_ROWS = 256  # pairs of texts that a task holds at a time
BLOCK = 1 << 18  # shingles and registers of a large band group in one block of it


def shingle_sets(piece: Piece) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of five words, or
    of all its words if it has fewer."""
    words = Words(piece, VISIBLE)
    grams = combine(words.hashes, SHINGLE)
    for first, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= SHINGLE:
            own = np.sort(grams[first : first + count - SHINGLE + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
        elif count:
            yield combine(words.hashes[first : first + count], count)
        else:
            yield grams[:0]


def registers(smallest: np.ndarray) -> np.ndarray:
    """Compress hashes of 57 bits to 16: the number of leading zeros, then the
    bits after the leading one."""
    exponent = np.frexp((smallest >> np.uint64(4)).astype(np.float64))[1].astype(np.uint64)
    shift = np.maximum(exponent.astype(np.int64) + 4 - 1 - MANTISSA, 0).astype(np.uint64)
    mantissa = (smallest >> shift) & np.uint64((1 << MANTISSA) - 1)
    zeros = np.uint64(64 - BUCKET_BITS - 4) - exponent
    return ((zeros << np.uint64(MANTISSA)) | mantissa).astype(np.uint16)


EDGES = np.arange(BUCKETS + 1, dtype=np.float64) * 2.0 ** (64 - BUCKET_BITS)


def smallest_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each set in each bucket, one row per set. The top
    bits of a hash choose its bucket."""
    starts = EDGES[:-1].astype(np.uint64)
    smallest = np.full((len(sets), BUCKETS), NO_HASH)
    for row, own in enumerate(sets):
        first = np.searchsorted(own, starts)
        filled = np.append(first[1:], len(own)) > first
        smallest[row, filled] = own[first[filled]]
    return smallest


def signatures(smallest: np.ndarray) -> np.ndarray:
    """The registers of each set, from its smallest hashes."""
    rest = smallest & np.uint64((1 << (64 - BUCKET_BITS)) - 1)
    return np.where(smallest == NO_HASH, np.uint16(EMPTY), registers(rest))


#: For each bucket, all buckets in an order of its own.
LENDERS = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One number for the smallest hashes of each band; -1 for empty sets.

    An empty bucket borrows the hash of another one, the first filled in an order
    that is the same for all sets. So a band always takes four hashes to agree,
    also between short texts, which leave most buckets empty.
    """
    lent = smallest.copy()
    row, bucket = np.nonzero((smallest == NO_HASH) & (smallest != NO_HASH).any(axis=1, keepdims=True))
    for turn in range(BUCKETS):
        found = smallest[row, LENDERS[bucket, turn]]
        lent[row, bucket] = found
        row, bucket = row[found == NO_HASH], bucket[found == NO_HASH]
        if not len(row):
            break
    keys = np.zeros((len(smallest), BUCKETS // BAND), np.uint64)
    for i in range(BAND):
        keys = keys * np.uint64(BASE) + lent[:, i::BAND]
    return np.where(lent[:, ::BAND] == NO_HASH, NO_HASH, mix(keys)).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple:
    """Similarity of pairs of sets from their registers and sizes, and the
    number of buckets it rests on.

    Registers of different hashes agree by chance; for smallest values spread
    like those of sets of these sizes, that chance is about 0.72 / 2 ** MANTISSA
    times x * (1 - x), with x the first set's share of both sizes. The estimate
    is corrected by it.
    """
    used = (a != EMPTY) | (b != EMPTY)
    n = np.maximum(used.sum(axis=1), 1)
    share = n_a / (n_a + n_b)
    chance = 0.72 / 2**MANTISSA * share * (1 - share)
    return ((used & (a == b)).sum(axis=1) / n - chance) / (1 - chance), n


def _sign(text: str, id_column: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for piece in pieces(batch.column(text)):
                sets = list(shingle_sets(piece))
                smallest = smallest_hashes(sets)
                packed, bands = signatures(smallest).view(np.int64), band_keys(smallest)
                whole = [
                    [own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)] for own in sets
                ]
                whole = np.array(whole, np.uint64).view(np.int64)
                offsets = pa.array(np.arange(len(sets) + 1) * bands.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(id_column).slice(row, len(sets)).cast(pa.int64()),
                        pa.array([len(own) for own in sets], pa.int64()),
                        pa.array(whole[:, 0]),
                        pa.array(whole[:, 1]),
                        pa.ListArray.from_arrays(offsets, pa.array(packed.ravel())),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )
                row += len(sets)

    return sign


def _registers(column: pa.Array) -> np.ndarray:
    """The registers of a column that packs four into a number."""
    return column.flatten().to_numpy().view(np.uint16).reshape(len(column), BUCKETS)


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """False for pairs whose sizes rule a link out, or whose estimate is more
    than five standard errors too low."""
    likely, n = estimate(a, b, n_a, n_b)
    slack = 5 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / n)
    return (likely + slack >= SIMILARITY) & _sized(n_a, n_b)


def _sized(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    return np.minimum(n_a, n_b) >= SIMILARITY * np.maximum(n_a, n_b)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that may be similar."""
    for batch in batches:
        sizes = [batch.column(n).to_numpy() for n in ("n_a", "n_b")]
        kept = may_be_similar(*[_registers(batch.column(c)) for c in ("registers_a", "registers_b")], *sizes)
        yield batch.filter(pa.array(kept)).select(["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough. Rows come sorted by
    ``a``, so the set of a document with many partners is made once."""
    last, of_a = None, None
    for batch in batches:
        texts_a, ids_a = batch.column("text_a"), batch.column("a").to_pylist()
        sets_b = [own for piece in pieces(batch.column("text_b")) for own in shingle_sets(piece)]
        kept = []
        for row, (a, of_b) in enumerate(zip(ids_a, sets_b)):
            if a != last:
                piece = next(pieces(texts_a.slice(row, 1)))
                last, of_a = a, next(shingle_sets(piece))
            shared = len(np.intersect1d(of_a, of_b, assume_unique=True))
            union = len(of_a) + len(of_b) - shared
            kept.append(shared * 100 >= union * round(SIMILARITY * 100))
        yield batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links between ``a`` and ``b``: rows ``node``,
    ``root`` for every linked node, root being the smallest of its component.

    Links are turned towards ever smaller neighbours, alternately from larger
    and from smaller ones, until every node is linked to its root alone. Each
    step joins and aggregates; no neighbourhood is gathered in one place.
    """

    def towards_least(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return links.join(least, "a")

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = towards_least(large.distinct())
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            near.select("a", F.col("least").alias("b"))
        )
        links = written(small.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))
            ).distinct()
        state = now


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that stand near each other in one band group. Rows
    come sorted; only the last few of the batch before are kept."""
    names = ["band", "key", "id"]
    tail = np.zeros((3, 0), np.int64)
    for batch in batches:
        own = np.array([batch.column(n).to_numpy() for n in names], np.int64)
        rows = np.concatenate([tail, own], axis=1)
        for step in range(1, NEIGHBOURS + 1):
            first = max(0, tail.shape[1] - step)
            x, y = rows[:, first : max(first, rows.shape[1] - step)], rows[:, first + step :]
            pair = np.sort(np.array([x[2], y[2]]), axis=0)[:, (x[:2] == y[:2]).all(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])
        tail = rows[:, -NEIGHBOURS:]


def band_groups(signed: DataFrame) -> DataFrame:
    """Documents that agree with another one in a band of buckets: a row for
    each such band, with the size ``n`` and a ``leader`` of its group."""
    width = BUCKETS // BAND
    following = {f"next_{i}": F.get("bands", (F.col("band") + i) % width) for i in (1, 2, 3)}
    bands = signed.select("id", "n_shingles", "bands", F.posexplode("bands").alias("band", "key"))
    bands = bands.filter(F.col("key") != -1).withColumns(following).drop("bands")
    leaders = (
        bands.groupBy("band", "key")
        .agg(F.min_by("id", F.xxhash64("id", "band")).alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return written(bands.join(leaders, ["band", "key"]), "bands")


def near_pairs(groups: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that stand near each other in a group.

    Each document is compared with one leader, another for each band, and with
    its neighbours when the group is sorted by the bands that follow. That is
    every pair of a small group; large ones are dealt over many tasks.
    """
    order = ["band", "key", "next_1", "next_2", "next_3", "id"]
    parts = F.when(F.col("n") > NEIGHBOURS + 1, F.ceil(F.col("n") / 1024)).otherwise(1)
    near = (
        groups.repartition("band", "key", F.pmod(F.xxhash64("id"), parts))
        .sortWithinPartitions(*order)
        .select("band", "key", "id")
        .mapInArrow(_neighbours, "a long, b long")
    )
    led = groups.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    return near.union(led).filter("a < b").distinct()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text."""
    for batch in batches:
        row = 0
        for piece in pieces(batch.column("text")):
            sets = list(shingle_sets(piece))
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(row, len(sets)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                ],
                ["id", "shingles"],
            )
            row += len(sets)


def _shared(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the other sets has in common with a sorted one."""
    values = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat(found, starts, dtype=np.int64)


def _candidates(
    cell: pa.Table, signs: np.ndarray, keys: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each probe the other documents that may be similar and aren't
    connected with it yet, by their registers and bands."""
    ids, roots, minor, probe, target = [cell.column(c).to_numpy() for c in ("id", "root", "minor", "probe", "target")]
    band = cell.column("band")[0].as_py()
    for row in np.flatnonzero(probe & (sizes > 0)):
        # Two probes meet twice, so one of both meetings is enough.
        once = target & (~minor | (ids > ids[row]))
        at = np.flatnonzero(once & (roots != roots[row]) & _sized(sizes, sizes[row]))
        at = at[may_be_similar(signs[at], signs[row], sizes[at], sizes[row])]
        # Pairs that agree in an earlier band as well are compared there.
        agree = (keys[at] == keys[row]) & (keys[row] != -1)
        at = at[agree[:, band] & ~agree[:, :band].any(axis=1)]
        if len(at):
            yield row, at


def _hopeful(cell: pa.Table) -> pa.Table:
    """The documents of a cell that have a candidate, or are one."""
    cell = cell.combine_chunks()
    keys = cell.column("bands").combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    found = np.zeros(len(cell), bool)
    signs = _registers(cell.column("registers").combine_chunks())
    for row, at in _candidates(cell, signs, keys, cell.column("n_shingles").to_numpy()):
        found[row] = found[at] = True
    return cell.filter(pa.array(found)).select(["band", "key", "id"])


def _across(cell: pa.Table) -> pa.Table:
    """Links between a probe and another document that are not connected yet."""
    cell = cell.combine_chunks()
    ids = cell.column("id").to_numpy()
    shingles = cell.column("shingles").combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    sets = np.split(shingles.flatten().to_numpy().view(np.uint64), np.cumsum(sizes)[:-1])
    links = [np.zeros((2, 0), np.int64)]
    smallest = smallest_hashes(sets)
    for row, at in _candidates(cell, signatures(smallest), band_keys(smallest), sizes):
        shared = _shared(sets[row], [sets[i] for i in at])
        at = at[shared * 100 >= (sizes[at] + sizes[row] - shared) * round(SIMILARITY * 100)]
        links.append(np.array([ids[at], np.full(len(at), ids[row])]))
    a, b = np.concatenate(links, axis=1)
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def remaining_links(groups: DataFrame, texts: DataFrame, roots: DataFrame, signed: DataFrame) -> DataFrame:
    """Links in large groups that ``near_pairs`` may have passed over and that
    still matter, because nothing else connects their documents.

    The documents outside a group's largest component are compared with all of
    the group, in blocks of bounded size, so a large group of copies costs one
    comparison for each outsider and copy. Registers are compared first, and only
    documents that may be similar to another one send their full sets. Only links
    leave a task.
    """
    large = groups.filter(F.col("n") > NEIGHBOURS + 1).select("band", "key", "id", "n_shingles")
    placed = large.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    open_groups = (
        placed.groupBy("band", "key", "root")
        .agg(F.sum(F.col("n_shingles") + 2 * BUCKETS).alias("size"))
        .groupBy("band", "key")
        .agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"))
        .filter("size > main.size")
        .select(
            "band", "key", F.col("main.root").alias("main"),
            F.ceil(F.col("size") / BLOCK).alias("blocks"),
            F.ceil((F.col("size") - F.col("main.size")) / BLOCK).alias("probe_blocks"),
        )
    )
    rows = written(
        placed.join(open_groups, ["band", "key"])
        .withColumn("minor", F.col("root") != F.col("main"))
        .drop("main", "n_shingles")
        .distinct(),
        "open",
    )
    def own_block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks)

    def every_block(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    columns = ["band", "key", "id", "root", "minor"]
    everyone = rows.select(
        *columns, F.lit(False).alias("probe"), F.lit(True).alias("target"),
        own_block("blocks").alias("block"), every_block("probe_blocks").alias("probe_block"),
    )
    probes = rows.filter("minor").select(
        *columns, F.lit(True).alias("probe"), F.lit(False).alias("target"),
        every_block("blocks").alias("block"), own_block("probe_blocks").alias("probe_block"),
    )
    cell = ["band", "key", "block", "probe_block"]
    # A document with both parts in a cell is sent there once.
    dealt = everyone.union(probes).groupBy(*cell, "id", "root", "minor").agg(
        F.bool_or("probe").alias("probe"), F.bool_or("target").alias("target")
    )
    dealt = written(dealt, "cells")
    registers_of = dealt.join(signed.select("id", "n_shingles", "registers", "bands"), "id")
    hopeful = written(
        registers_of.groupBy(*cell).applyInArrow(_hopeful, "band int, key long, id long").distinct(), "hopeful"
    )
    members = texts.join(hopeful.select("id").distinct(), "id", "left_semi").select("id", "text")
    sets = written(members.mapInArrow(_shingled, "id long, shingles array<long>"), "sets")
    cells = dealt.join(hopeful, ["band", "key", "id"], "left_semi").join(sets, "id").groupBy(*cell)
    return written(cells.applyInArrow(_across, "a long, b long"), "late-links")


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs that may be similar by their registers."""
    signs = signed.select("id", F.col("n_shingles").alias("n"), "registers")
    both = pairs.join(_side(signs, "a"), "a").join(_side(signs, "b"), "b")
    return both.mapInArrow(_promising, "a long, b long")


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in df.columns])


def find_links(texts: DataFrame, likely: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = written(likely, "pairs").join(_side(texts, "b"), "b").join(_side(texts, "a"), "a")
    similar = both.sortWithinPartitions("a").mapInArrow(_similar, "a long, b long")
    with holding(texts.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS)):
        return written(similar, "similar")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: ``id``, ``n_shingles``, ``component_id`` and
    ``kept``, true for the one document of each group that stays.

    Documents are linked if their sets of five-word shingles, of white-space
    separated words with A-Z lower-cased, share 75 % of all their shingles;
    groups are what links connect, named by their smallest id. Texts with fewer
    words are one shingle. Null and empty texts have none and link with nothing.
    Rows with the same id count as one document with several texts; one without
    an id can't be named, so it stays and has no group.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, registers array<long>, bands array<long>"
    signed = written(texts.mapInArrow(_sign("text", "id"), schema), "signatures")
    named = signed.filter("id is not null and n_shingles > 0")
    equal = ["n_shingles", "set_a", "set_b"]
    first = named.groupBy(*equal).agg(F.min("id").alias("first"))
    copies = written(named.select("id", *equal).join(first, equal).select("id", "first"), "copies")
    distinct = named.join(copies.filter("id = first").distinct(), "id", "left_semi")
    texts = texts.filter("id is not null")
    groups = band_groups(distinct)
    links = find_links(texts, likely_pairs(near_pairs(groups), distinct))
    roots = components(links.union(copies.filter("id <> first").select("first", "id")))
    more = remaining_links(groups, texts, roots, distinct)
    roots = components(roots.toDF("a", "b").union(more).filter("a <> b"))
    return signed.join(roots, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("root", "id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group, and all columns of ``docs``."""
    dropped = group_near_duplicates(docs, doc_id, text).filter(~F.col("kept")).select("id").distinct()
    return docs.join(dropped, docs[doc_id] == dropped["id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
