"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from shelfline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text):
    return Counter(TERM.findall((text or "").translate(str.maketrans(UPPER, LOWER))))


def rank_all(docs, items):
    counts = {doc: terms(text) for doc, text in docs}
    counts = {doc: own for doc, own in counts.items() if own}
    n_docs, n_words = len(counts), sum(own.total() for own in counts.values())
    held = Counter(t for own in counts.values() for t in own)
    rows = set()
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 25 + 75 * own.total() * n_docs // n_words
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t, n in terms(text).items() if own[t]
            )
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return rows


def made_up(seed=2, n=500):
    """Invented texts with common and rare words, copies, and odd ones."""
    rng = random.Random(seed)
    words = ["the", "The", "été", "7"] * 30 + [f"w{rng.randint(0, 300)}" for _ in range(600)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(n)]
    docs += [(n + i, docs[7][1]) for i in range(20)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "the w1 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)]
    items += [(100, docs[7][1]), (101, None), (102, "..."), (103, "nowhere"), (104, "the " * 50), (105, "w5")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"TERMS": 50}, {"RUN": 64, "BLOCK": 3}])
def test_equals_plain_version(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    docs, items = made_up()
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = {tuple(r) for r in search.rank_documents(documents, benchmark).collect()}
    assert got == rank_all(docs, items)


def test_blocks_are_skipped(spark, monkeypatch):
    """Only documents of blocks whose bound is high enough are scored."""
    import pyarrow as pa

    docs, items = made_up()
    index = pa.Table.from_batches(search._vectors(iter([pa.record_batch(
        [pa.array([d for d, _ in docs]), pa.array([t for _, t in docs])], ["doc_id", "text"])])))
    index = index.combine_chunks().filter(pa.compute.greater(index["n_terms"], 0))
    held = Counter(index["terms"].combine_chunks().flatten().to_pylist())
    block = [(i, Counter(search.words_of(t or "").view("int64").tolist())) for i, t in items]
    queries = search.Queries(block, held, len(index), sum(index["n_terms"].to_pylist()))
    leaders = search.Leaders(queries)
    search._search_run(queries, index.to_batches()[0], leaders)
    scored = []
    monkeypatch.setattr(search.Leaders, "offer", lambda self, item, found, scores: scored.extend(found))
    search._search_run(queries, index.to_batches()[0], leaders)
    touched = sum(bool(terms(t) & terms(q)) for _, t in docs for _, q in items)
    assert 0 < len(scored) < touched / 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(docs, items).count() == 1
