"""Filter pages by the reputation of their hosts, learned from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import LOWER, UPPER, written
from shelfline.session import small_side, table

#: Verdicts for a host with its subdomains, and for paths that begin alike.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Second-level names below country codes under which domains are registered.
SHARED_SUFFIXES = ("ac", "co", "com", "edu", "gov", "net", "org")
TIMES_WORSE = 2  # odds of a bad page on a blocked host, against those of all pages
DEVIATIONS = 1.64  # of the posterior, between its mean and the bound
SALTS = 8  # parts into which the pages of one host are dealt


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix it is registered under."""
    shared = "|".join(SHARED_SUFFIXES)
    suffix = F.regexp_extract(host, rf"((?:(?:^|\.)(?:{shared})(?=\.[a-z]{{2}}$))?(?:^|\.)[^.]*)$", 1)
    domain = F.regexp_extract(host, rf"([^.]*(?:\.(?:{shared})(?=\.[a-z]{{2}}$))?\.[^.]*)$", 1)
    return F.when(domain == "", host).otherwise(domain), F.ltrim(suffix, F.lit("."))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        of_host, slash, start = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + start)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _shrunk(counts: DataFrame, key: str, prior: DataFrame, parent: str) -> DataFrame:
    """The bad share of each ``key``, drawn towards the share of its ``parent``.

    How strongly follows from the data: if the keys below one parent differ no
    more than chance makes them, the prior weighs as much as 1000 pages, and
    less the more they differ. Returns ``a`` and ``b`` of the beta posterior.
    """
    children = counts.groupBy(key, parent).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    known = children.join(prior.select(parent, F.col("share").alias("mean")), parent)
    spread = F.pow(F.col("bad") - F.col("n") * F.col("mean"), F.lit(2)) / (
        F.col("mean") * (1 - F.col("mean"))
    )
    excess = F.sum(spread - F.col("n")) / F.nullif(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0))
    likeness = F.least(F.greatest(F.coalesce(excess, F.lit(0.001)), F.lit(0.001)), F.lit(0.999))
    weight = known.agg((1 / likeness - 1).alias("weight"))
    posterior = known.crossJoin(F.broadcast(weight)).select(
        key,
        (F.col("weight") * F.col("mean") + F.col("bad")).alias("a"),
        (F.col("weight") * (1 - F.col("mean")) + F.col("n") - F.col("bad")).alias("b"),
    )
    return written(posterior.withColumn("share", F.col("a") / (F.col("a") + F.col("b"))), key)


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host``, ``bad_bound`` and ``overall`` for a table with ``host`` and
    ``bad``: 1 or 0 for labelled pages, null for others.

    A host's share of bad pages is drawn towards that of its registered domain,
    that one's towards its suffix's, and the suffix's towards the share of all
    pages, which is ``overall``. ``bad_bound`` is a lower bound of the host's
    share: it is high only where enough labelled pages say so. Pages are counted
    once; every later step works on a row per host or fewer.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    counts = written(
        pages.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix, "every": F.lit(0)}),
        "hosts",
    )
    # One bad and one good page more than labelled keep the share off 0 and 1.
    overall = counts.groupBy("every").agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("share"))
    prior = overall
    for key, parent in (("suffix", "every"), ("domain", "suffix"), ("host", "domain")):
        prior = _shrunk(counts, key, prior, parent)
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    bound = prior.select("host", (F.col("share") - DEVIATIONS * deviation).alias("bad_bound"))
    return bound.crossJoin(F.broadcast(overall.select(F.col("share").alias("overall"))))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table with ``url``
    and ``bad`` (1 or 0 for labelled pages, null for others).

    The longest fitting rule decides. Without one, a page is blocked if its host
    is worse than the rest: if even the lower bound of its share of bad pages
    means ``TIMES_WORSE`` the odds of all pages. Pages with a null URL, or one
    without ``://``, share the empty host. Repeated rows are judged alike, and an
    empty table stays empty.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.withColumns({"host": host, "path": path})
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    odds = lambda share: F.col(share) / (1 - F.col(share))
    worse = host_reputation(placed.select("host", "bad")).filter(
        (F.col("bad_bound") > 0) & (odds("bad_bound") > TIMES_WORSE * odds("overall"))
    )
    dealt = written(worse.select(F.col("host").alias("_host")), "worse").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    part = F.pmod(F.xxhash64("url"), F.lit(SALTS))
    return (
        placed.join(small_side(dealt), (F.col("host") == F.col("_host")) & (part == F.col("_part")), "left")
        .withColumns({
            "rule": rule,
            "verdict": F.coalesce(decision, F.when(F.col("_host").isNotNull(), "block").otherwise("allow")),
        })
        .drop("_host", "_part")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page. A page counts as labelled where ``labels`` has
    its id, and as bad if it is of low quality or toxic there."""
    labels = table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")
    )
    pages = table(spark, tables_dir, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
