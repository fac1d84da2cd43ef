"""Allows or blocks web pages by their URLs.

Rules that people wrote decide first. They name a host, with all its subdomains, and the
start of a path; the longest one that fits wins. For other URLs, combinations of tokens
decide that are typical of blocked URLs: frequent-pattern growth finds token sets that
occur with the label, and those with enough support and confidence become rules. Each
rule is filed under one of its tokens, so that a URL meets only the few that it may fit.

Null URLs and those without ``://`` have an empty host and path; no written rule fits
them. URLs that no rule fits are allowed.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.text import ascii_lower
from voltlake.sources.tables import fresh_dir, read_input

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOW, BLOCK = "allow", "block"
#: Patterns are mined from at most about so many labelled URLs.
MAX_TRAINING_URLS = 1_000_000
#: Share of the labelled URLs that a pattern must occur in, at least ``MIN_URLS`` of them,
#: and share of those with the pattern that must be blocked.
MIN_SUPPORT, MIN_URLS, MIN_CONFIDENCE = 0.002, 10, 0.95
#: So many of a URL's tokens, those that say most about its label, are mined. With patterns
#: of at most ``PATTERN_TOKENS`` tokens that bounds how many there can be.
TOKENS_PER_URL, PATTERN_TOKENS = 10, 3


class WrittenRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: The rules of this corpus.
WRITTEN_RULES = (
    WrittenRule("org", "/", ALLOW),
    WrittenRule("example.org", "/es/", BLOCK),
    WrittenRule("example.org", "/en/1", BLOCK),
    WrittenRule("com", "/fr/", ALLOW),
    WrittenRule("com", "/de/", BLOCK),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: tuple[WrittenRule, ...]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else null."""
    choice = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def tokens(url: Column) -> Column:
    """The distinct words and numbers of a URL; those of the host are marked."""
    def parts(text: Column, mark: str) -> Column:
        return F.transform(F.array_remove(F.split(text, "[^a-z0-9]+"), ""), lambda t: F.concat(F.lit(mark), t))

    after_host = ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))
    return F.array_distinct(F.concat(parts(host_of(url), "host:"), parts(after_host, "")))


def _telling_tokens(labelled: DataFrame, least: int, total: int, blocked: int) -> DataFrame:
    """``labelled`` (``url, blocked, tokens``) with the tokens of each URL that say most
    about its label, of those found in at least ``least`` URLs."""
    each = labelled.select("url", "blocked", F.explode("tokens").alias("token"))
    share = blocked / total
    weights = each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("b")).where(
        F.col("n") >= least
    ).select("token", (F.abs(F.col("b") - F.col("n") * share) / F.sqrt("n")).alias("weight"))
    # At most tokens / least rows, whatever the number of URLs.
    return each.join(F.broadcast(weights), "token").groupBy("url", "blocked").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("weight", "token")), asc=False), 1, TOKENS_PER_URL)["token"].alias("tokens")
    )


def mine(urls: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> dict[tuple[str, ...], float]:
    """Token sets that are typical of blocked URLs, with their confidence.

    ``urls`` has ``url`` and ``blocked``, a boolean; rows without either are ignored, and
    a URL counts as blocked if one of its rows is. At most about ``max_urls`` distinct ones,
    drawn by a hash, are used. A set is left out if a part of it is as certain.
    """
    spark = urls.sparkSession
    folder = fresh_dir(spark, "url-rules")
    known = urls.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    distinct = known.select(F.approx_count_distinct("url")).first()[0]
    part = F.pmod(F.xxhash64("url", F.lit(11)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_urls / max(1, distinct)))
    known.where(part).groupBy("url").agg(F.bool_or("blocked").alias("blocked")).withColumn(
        "tokens", tokens(F.col("url"))
    ).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    total, blocked = labelled.select(F.count("*"), F.count_if("blocked")).first()
    if not blocked:
        return {}
    least = max(MIN_URLS, int(total * MIN_SUPPORT))
    mark = F.when(F.col("blocked"), F.array(F.lit(BLOCK.upper()))).otherwise(F.array().cast("array<string>"))
    baskets = _telling_tokens(labelled, least, total, blocked).select(F.concat("tokens", mark).alias("items"))
    baskets.write.parquet(f"{folder}/baskets")
    stored = spark.read.parquet(f"{folder}/baskets")
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(1, stored.count()))).fit(stored)
    sets = model.freqItemsets.select(
        F.array_sort(F.array_remove("items", BLOCK.upper())).alias("pattern"),
        F.array_contains("items", BLOCK.upper()).alias("blocked"), "freq",
    ).where(F.size("pattern").between(1, PATTERN_TOKENS))
    found = sets.groupBy("pattern").agg(
        F.max(F.when(F.col("blocked"), F.col("freq"))).alias("hits"), F.max(F.when(~F.col("blocked"), F.col("freq"))).alias("all"),
    ).where(F.col("hits") >= MIN_CONFIDENCE * F.col("all")).select("pattern", (F.col("hits") / F.col("all")).alias("confidence"))
    rules: dict[tuple[str, ...], float] = {}
    for row in sorted(found.collect(), key=lambda r: (len(r["pattern"]), r["pattern"])):
        pattern = frozenset(row["pattern"])
        if not any(pattern.issuperset(shorter) and c >= row["confidence"] for shorter, c in _filed(rules, pattern)):
            rules[tuple(row["pattern"])] = row["confidence"]
    return rules


def _filed(rules: dict[tuple[str, ...], float], pattern: frozenset[str]) -> Iterator[tuple[tuple[str, ...], float]]:
    """The rules made of one or two of the pattern's tokens."""
    names = sorted(pattern)
    for parts in [(a,) for a in names] + [(a, b) for a in names for b in names if a < b]:
        if parts in rules:
            yield parts, rules[parts]


def fits_a_pattern(url: Column, rules: dict[tuple[str, ...], float]) -> Column:
    """Whether a URL has all tokens of one of ``rules``."""
    uses: dict[str, int] = defaultdict(int)
    for pattern in rules:
        for token in pattern:
            uses[token] += 1
    index: dict[str, list[frozenset[str]]] = defaultdict(list)
    for pattern in rules:
        index[min(pattern, key=lambda t: (uses[t], t))].append(frozenset(pattern))
    index = dict(index)

    def fits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series([
                any(pattern <= own for token in own if token in index for pattern in index[token])
                for own in map(frozenset, lists)
            ], dtype=bool)

    return F.pandas_udf(fits, "boolean")(tokens(url)) if rules else F.lit(False)


def judge(pages: DataFrame, written: tuple[WrittenRule, ...], mined: dict[tuple[str, ...], float]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of each page (``page_id, url``); ``rule`` is
    the written rule that decided, else null."""
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    choice = written_rule(F.col("host"), F.col("path"), written)
    return rows.select("page_id", "host", "path", choice["name"].alias("rule"), F.coalesce(
        choice["verdict"], F.when(fits_a_pattern(F.col("url"), mined), BLOCK).otherwise(ALLOW)
    ).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page, whether its URL is allowed. The written rules' own verdicts are the labels
    from which patterns for the other URLs are mined."""
    pages = read_input(spark, root, "pages").select("page_id", "url")
    verdict = written_rule(host_of(F.col("url")), path_of(F.col("url")), WRITTEN_RULES)["verdict"]
    return judge(pages, WRITTEN_RULES, mine(pages.select("url", (verdict == BLOCK).alias("blocked"))))
