"""URL filters: explicit rules first, then the reputation of the host.

A host's reputation is its share of bad pages, estimated from its labelled ones
and a prior. Priors are beta distributions fitted to the data: all pages give
the prior of a suffix, the suffix that of its registered domains, and a domain
that of its hosts, each time without the member's own pages. How much a prior weighs follows from how much the members of
a level differ. A host is blocked only when even the lower bound of its
posterior is too bad, and would be without any single bad page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import saved

#: Labels that form a public suffix together with a country's two letters, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "go", "gouv", "ltd", "mil", "ne", "net", "or", "org", "sch")
#: Posteriors that count for more pages are bounded as normal distributions.
NORMAL_FROM = 5000
#: Known hosts are broadcast up to this many, and joined through a shuffle beyond.
BROADCAST_HOSTS = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    """`host/path`: covers the host and its subdomains where the url's path starts with /path."""

    rule: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, rest = self.rule.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith("/" + rest)


def url_host(url: Column) -> Column:
    """The part after the first :// up to / ? # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_levels(host: Column) -> tuple[Column, Column]:
    """(suffix, registered domain) of a host, without its port."""
    labels = F.split(F.regexp_replace(host, r":[0-9]*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - (n - 1), F.lit(1)), n), ".")
    long = (F.size(labels) > 2) & (F.length(last(1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVEL)
    return F.when(long, last(2)).otherwise(last(1)), F.when(long, last(3)).otherwise(last(2))


def beta_below(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of a beta distribution below x: its continued fraction, on the side where that converges fast."""
    swap = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swap, 1 - x, x), np.where(swap, b, a), np.where(swap, a, b)
    gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(gamma(a + b) - gamma(a) - gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    value = np.ones_like(x)
    for m in range(200, 0, -1):
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        value = 1 + odd / (1 + even / value)
    below = front / value
    return np.where(swap, 1 - below, below)


def beta_bound(a: np.ndarray, b: np.ndarray, sure: float) -> np.ndarray:
    """What a beta-distributed share exceeds with probability `sure`."""
    mean = a / (a + b)
    normal = mean - NormalDist().inv_cdf(sure) * np.sqrt(mean * (1 - mean) / (a + b + 1))
    few = a + b <= NORMAL_FROM
    low, high = np.full(few.sum(), 1e-12), np.full(few.sum(), 1 - 1e-12)
    for _ in range(40):
        middle = (low + high) / 2
        under = beta_below(middle, a[few], b[few]) < 1 - sure
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    normal[few] = low
    return np.clip(normal, 0, 1)


def _strength(members: DataFrame) -> float:
    """The number of pages that a prior counts as, from how much (pages, bad_pages) spread around `prior`."""
    n, p = F.col("pages"), F.col("prior")
    chance = p * (1 - p)
    found = members.agg(F.sum((F.col("bad_pages") - n * p) ** 2 - n * chance), F.sum(n * (n - 1) * chance)).first()
    alike = found[0] / found[1] if found[1] else 0.5
    return 1 / min(max(alike, 1e-6), 0.9) - 1


def host_reputation(labelled: DataFrame, sure: float = 0.95) -> DataFrame:
    """level, name, pages, bad_pages, bad_rate (mean), bad_low (exceeded with probability `sure`).

    Comes from rows (url, bad boolean). Levels are host, domain, suffix and all;
    the last three say what to expect of a host without labelled pages. Rows
    with a null `bad` or a url without a host are left out.
    """
    host = url_host(F.col("url"))
    hosts = saved(labelled.where("bad IS NOT NULL").select(host.alias("host"), F.col("bad").cast("long").alias("bad"))
                  .where("host <> ''").groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad_pages")))
    suffix, domain = host_levels(F.col("host"))
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain, "all": F.lit("")})
    sums = [F.sum(c).alias(c) for c in ("pages", "bad_pages")]
    whole = hosts.agg(*sums).select(F.lit("").alias("all"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pages", "bad_pages")])
    levels, of = [], {}

    def rate(strength: float, pages: Column, bad: Column) -> Column:
        return (bad + strength * F.col("prior")) / (pages + strength)

    def add(level: str, rows: DataFrame, parent: DataFrame, key: str, by: list[str], strength: float) -> DataFrame:
        """The level's members, each with the prior that its parent gives without the member's own pages."""
        above = parent.select(*by, F.struct("pages", "bad_pages", "prior").alias("up"))
        joined = rows.join(above, by)
        rest = [F.col(f"up.{c}") - F.col(c) for c in ("pages", "bad_pages")]
        found = joined.withColumn("prior", (rest[1] + strength * F.col("up.prior")) / (rest[0] + strength)).drop("up")
        of[level] = _strength(found)
        one = F.when(F.col("bad_pages") > 0, 1).otherwise(0)  # the bound must hold without any one bad page
        fewer = F.col("pages") - one, F.col("bad_pages") - one
        if level == "host":
            a, n = of[level] * F.col("prior") + fewer[1], of[level] + fewer[0]
        else:
            a, n = rate(of[level], *fewer), F.lit(1.0)
        levels.append((level, found.select(
            F.lit(level).alias("level"), F.col(key).alias("name"), "pages", "bad_pages",
            rate(of[level], F.col("pages"), F.col("bad_pages")).alias("bad_rate"), a.alias("a"), (n - a).alias("b"))))
        return found

    top = add("all", whole, whole.withColumn("prior", F.lit(0.5)), "all", ["all"], 1.0)
    suffixes = add("suffix", hosts.groupBy("all", "suffix").agg(*sums), top, "suffix", ["all"], 1.0)
    domains = add("domain", hosts.groupBy("suffix", "domain").agg(*sums), suffixes, "domain", ["suffix"], of["suffix"])
    add("host", hosts, domains, "host", ["suffix", "domain"], of["domain"])
    # A host yet unknown differs from its domain as hosts do, from its suffix as domains do as well, and so on.
    weight = {"host": 1.0, "domain": of["host"], "suffix": min(of["host"], of["domain"]),
              "all": min(of["host"], of["domain"], of["suffix"])}
    rows = reduce(DataFrame.union, [found.withColumns({c: F.col(c) * weight[level] for c in "ab"}) for level, found in levels])

    def bound(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series(beta_bound(a.to_numpy(float), b.to_numpy(float), sure))

    return rows.select("level", "name", "pages", "bad_pages", "bad_rate", F.pandas_udf(bound, "double")("a", "b").alias("bad_low"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: tuple[UrlRule, ...] = (),
               max_bad: float = 0.25) -> DataFrame:
    """pages with a struct column `url_filter`: host, path, rule, bad_rate, bad_low, verdict (allow or block).

    The longest fitting rule decides; without one, a host whose `bad_low`
    exceeds `max_bad` is blocked. A host without labelled pages is judged like
    its registered domain, or else its suffix, or else all pages. Null urls and
    urls without a host are allowed. Every row comes back once; a column called
    `url_filter` is replaced.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    ranked = sorted(rules, key=lambda r: -len(r.rule))
    first = lambda value: F.coalesce(*[F.when(r.fits(host, path), F.lit(value(r))) for r in ranked],
                                     F.lit(None).cast("string"))
    reputation = saved(reputation)
    hosts = pages.select(host.alias("host")).where("host <> ''").distinct()
    suffix, domain = host_levels(F.col("host"))
    known = hosts.withColumns({"domain": domain, "suffix": suffix, "all": F.lit("")})
    for level in ("host", "domain", "suffix", "all"):
        own = reputation.where(F.col("level") == level).select(
            F.col("name").alias(level), F.struct("bad_rate", "bad_low").alias(f"of_{level}"))
        known = known.join(own, level, "left")
    known = saved(known.select(F.struct(F.col("host").alias("__host"), F.coalesce(
        "of_host", "of_domain", "of_suffix", "of_all").alias("is")).alias("__known")))
    known = F.broadcast(known) if known.count() <= BROADCAST_HOSTS else known
    joined = pages.join(known, host == F.col("__known.__host"), "left")
    bad_low = F.col("__known.is.bad_low")
    verdict = F.coalesce(first(lambda r: r.verdict), F.when(bad_low > max_bad, "block"), F.lit("allow"))
    return joined.withColumn("url_filter", F.struct(
        host.alias("host"), path.alias("path"), first(lambda r: r.rule).alias("rule"),
        F.col("__known.is.bad_rate").alias("bad_rate"), bad_low.alias("bad_low"), verdict.alias("verdict"),
    )).drop("__known")
