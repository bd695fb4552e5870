"""The comparison of sources against a plain Python version."""

import collections
import random
import re

import pyarrow as pa
import pytest

from shelfline.llm.source_audit import audit_sources, count_terms
from shelfline.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(UPPER, LOWER)))


def compare(docs, min_docs=30, leading=50):
    """All rows of the comparison, computed over every kept term."""
    rows = set()
    for lang in {d[1] or "" for d in docs}:
        own = [((d[2] or ""), terms(d[0])) for d in docs if (d[1] or "") == lang]
        found = collections.Counter(t for _, words in own for t in set(words))
        kept = sorted(t for t, n in found.items() if n >= min_docs)

        def shares(words):
            counts = collections.Counter(w for w in words if w in set(kept))
            total = sum(counts.values()) + 5 * len(kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        _, whole = shares(w for _, words in own for w in words)
        sources = {s: shares(w for o, words in own if o == s for w in words) for s in {s for s, _ in own}}
        for source, (counts, p) in sources.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, (_, q) in sources.items() if other != source]
            more = [(whole[t] - p[t], t) for t in kept if counts[t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:leading])):
                rows |= {(lang, source, part, item, -v, i) for i, (v, item) in enumerate(items, 1)}
    return rows


def made_up(seed=3, n=400):
    """Invented texts: few common words, some of them typical of one source."""
    rng = random.Random(seed)
    common = ["the", "Été", "naïve", "ÉTÉ", "a", "of", "Ω", "x1y"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = []
    for i in range(n):
        source = rng.choice(["s0", "s0", "s0", "s1", "s2", None, ""])
        words = rng.choices(common, k=rng.randint(0, 30)) + rng.choices(["Only", "ONLY", "rare"], k=source == "s1")
        docs.append((rng.choice([" ", "\n", "-", "7"]).join(words), rng.choice(["en", "en", "de", None]), source, i))
    docs += [(None, "en", "s9", 0), ("", "fr", "s0", 0), ("alone", "fr", "s1", 0), ("zoo " * 9000, "en", "s1", 0)]
    return docs + docs[:3]


@pytest.mark.parametrize("vocabulary", [1 << 20, 200])
def test_equals_plain_version(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(source_audit, "VOCABULARY", vocabulary)
    monkeypatch.setattr(source_audit, "SLICES", 8)
    docs = made_up()
    df = spark.createDataFrame(docs, "text string, lang string, source string, count long")
    got = {tuple(r) for r in audit_sources(df).collect()}
    assert got == compare(docs)


def test_terms_are_dealt_over_several_vocabularies(spark, monkeypatch):
    df = spark.createDataFrame(made_up(), "text string, lang string, source string, count long").na.fill("")
    whole = sorted(map(tuple, count_terms(df).collect()))
    monkeypatch.setattr(source_audit, "_parts", lambda texts: 3)
    assert sorted(map(tuple, count_terms(df).collect())) == whole


@pytest.mark.parametrize("words_held", [1 << 21, 500])
def test_repeated_words_are_sent_on_once(monkeypatch, words_held):
    """Lists made from many texts have each word of a source once, with its count."""
    monkeypatch.setattr(source_audit, "WORDS_HELD", words_held)
    texts = [(f"one two two {'three' if i % 2 else ''}", "en", f"s{i % 2}") for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["text", "lang", "source"])
    rows = [row for out in source_audit._term_lists([batch]) for row in out.to_pylist()]
    counts = collections.Counter()
    for row in rows:
        for term in row["terms"]:
            counts[row["source"], term] += row["times"]
    s0, s1 = {"en one": 500, "en two": 1000}, {"en one": 500, "en two": 1000, "en three": 500}
    held = {"en one": 1000, "en two": 1000, "en three": 500}
    assert counts == {(s, t): n for s, own in (("s0", s0), ("s1", s1), (None, held)) for t, n in own.items()}
    assert words_held == 500 or sum(len(row["terms"]) for row in rows) == 8


def test_no_frequent_terms(spark):
    docs = [("alone", "en", "s0"), ("here", "en", "s1"), ("7", "en", "s1")]
    got = {tuple(r) for r in audit_sources(spark.createDataFrame(docs, "text string, lang string, source string")).collect()}
    assert got == compare(docs)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
