"""Decide which pages to keep from their addresses.

Site rules come first: the longest rule that fits a page decides.  All other
addresses are searched for a weighted vocabulary with one Aho-Corasick pass.  A
term counts only between boundaries, so `sussex` doesn't hit `sex`.  One strict
term, or several different soft ones, block the page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Terms that block a page on their own.
STRICT_TERMS = ("adult-x", "porn", "porno", "xxx", "casino", "free-bets", "cheap-pills", "viagra",
                "cialis", "spam-farm", "ads-track", "escort", "hentai", "sexcam", "payday-loan")
#: Terms that block a page when several different ones occur.
SOFT_TERMS = ("adult", "sex", "nude", "bet", "bets", "betting", "poker", "slots", "jackpot", "win",
              "pills", "pharmacy", "cheap", "free", "discount", "spam", "ads", "track", "clickbait",
              "loan", "crack", "warez", "torrent", "keygen")
STRICT_WEIGHT, SOFT_WEIGHT, BLOCK_WEIGHT = 2, 1, 2

#: (host, path, verdict) of site rules; a rule fits its host and all subdomains.
SITE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    fits = [F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, SOFT_WEIGHT), (strict, STRICT_WEIGHT)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def url_weight(url: str | None, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS) -> int:
    """The summed weights of the different terms that stand between boundaries."""
    if not url:
        return 0
    text, hits = url.lower(), {}
    for end, (term, weight) in _automaton(strict, soft).iter(text):
        start = end + 1 - len(term)
        if not text[start - 1:start].isalnum() and not text[end + 1:end + 2].isalnum():
            hits[term] = weight
    return sum(hits.values())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the weight of the terms found.

    A null address or one without `://` has an empty host and path; no rule fits
    it, and its verdict rests on the terms alone.  Repeated rows are judged each.
    """
    terms = tuple(strict), tuple(soft)

    @F.pandas_udf("int")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([url_weight(u, *terms) for u in urls], dtype="int32")

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"), weights("url").alias("term_weight"))
    ruled = parts.withColumn("_site", site_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when(F.col("term_weight") >= BLOCK_WEIGHT, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", F.col("_site.rule").alias("rule"),
                        F.coalesce("_site.verdict", by_terms).alias("verdict"), "term_weight")


def filter_page_urls(spark, root: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, root, "pages"))
