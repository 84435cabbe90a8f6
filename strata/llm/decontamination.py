"""Benchmark decontamination by winnowing.

A document is contaminated by the benchmark windows (runs of consecutive words)
it contains. Both sides keep only the smallest hash of a shorter run within
every window, so each shared window is found through one kept hash, while about
one in three or four hashes is kept. A match on a kept hash is then extended to
the full windows that chose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import let, run_hashes, widen
from strata.llm.scratch import saved

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows are broadcast up to this many, and joined through a shuffle beyond.
BROADCAST_WINDOWS = 500_000


def contamination_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def fingerprints(words: Column, span: int) -> Column:
    """Kept hashes of a text: (span, hash, at, windows), where windows are the hashes of the runs of `span` words
    that begin at word `at` and after, and share `hash` as the smallest hash of a shorter run within them."""
    short = min(span, (span + 3) // 2)
    inside = span - short + 1

    def kept(parts: Column, whole: Column) -> Column:
        low = F.slice(widen(parts, 1, inside, F.least), 1, F.size(whole))
        starts = let(low, lambda m: F.filter(
            F.transform(m, lambda x, i: F.when(~x.eqNullSafe(F.get(m, i - 1)), F.struct(
                x.alias("hash"), i.alias("at")))), lambda x: x.isNotNull()))
        return let(starts, lambda s: F.transform(s, lambda x, i: F.struct(
            F.lit(span).alias("span"), x["hash"].alias("hash"), x["at"].alias("at"),
            F.slice(whole, x["at"] + 1, F.coalesce(F.get(s, i + 1)["at"], F.size(whole)) - x["at"]).alias("windows"))))

    return let(run_hashes(words, short), lambda parts: let(
        F.slice(widen(parts, short, span), 1, F.greatest(F.size(words) - (span - 1), F.lit(0))),
        lambda whole: kept(parts, whole)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = 13, percent: int = 5,
                       text: str = "text") -> DataFrame:
    """docs with a struct column `contamination`: n_words, n_hit, item_ids (sorted as strings), contaminated.

    A window is `span` consecutive words of an item (item_id, text), or all
    words of a shorter item. A document word is hit if it lies in any window's
    occurrence, and the document is contaminated if at least `percent`
    hundredths of its words are hit. Every row comes back once, repeated and
    null rows too; null and empty texts have no words, and items without words
    or id find nothing. A column called `contamination` is replaced.
    """
    items = saved(benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), contamination_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0))
    spans = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(span))).distinct().collect())
    if not spans:
        spans = [span]
    sized = [items.where(F.least(F.size("words"), F.lit(span)) == s)
             .select("item_id", F.explode(fingerprints(F.col("words"), s)).alias("f")) for s in spans]
    windows = sized[0]
    for more in sized[1:]:
        windows = windows.union(more)
    windows = saved(windows.select("item_id", F.col("f.span").alias("span"), F.col("f.hash").alias("hash"),
                                   F.explode("f.windows").alias("window")).distinct())
    wanted = windows.groupBy("span", "hash").agg(F.collect_set("window").alias("wanted"))
    if windows.count() <= BROADCAST_WINDOWS:
        wanted, windows = F.broadcast(wanted), F.broadcast(windows)

    # A text is known by its hash and length, so repeated texts are searched under one key.
    words = contamination_words(F.col(text))
    key = F.struct(F.xxhash64(F.col(text)).alias("h"), F.hash(F.col(text)).alias("g"), F.length(text).alias("n"))
    prints = F.concat(*[fingerprints(F.col("words"), s) for s in spans])
    hits = saved(
        docs.where(F.col(text) != "").select(key.alias("key"), words.alias("words"))
        .select("key", F.explode(prints).alias("f"))
        .select("key", F.col("f.span").alias("span"), F.col("f.hash").alias("hash"), F.col("f.at").alias("at"),
                F.col("f.windows").alias("windows"))
        .join(wanted, ["span", "hash"])
        .select("key", "span", "hash", F.explode(F.filter(
            F.transform("windows", lambda w, i: F.struct((F.col("at") + i).alias("at"), w.alias("window"))),
            lambda x: F.array_contains("wanted", x["window"]))).alias("x"))
        .select("key", "span", "hash", "x.at", "x.window").distinct())
    items_found = (hits.select("key", "span", "hash", "window").distinct().join(windows, ["span", "hash", "window"])
                   .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    places = F.collect_set(F.struct("at", "span"))
    words_hit = F.size(F.array_distinct(F.flatten(F.transform(
        places, lambda p: F.sequence(p["at"], p["at"] + p["span"] - 1)))))
    found = hits.groupBy("key").agg(words_hit.cast("long").alias("n_hit")).join(items_found, "key").select(
        F.col("key").alias("__key"), F.struct("n_hit", "item_ids").alias("__found"))

    n_words, n_hit = F.col("__n_words"), F.coalesce(F.col("__found.n_hit"), F.lit(0).cast("long"))
    counted = docs.withColumns({"__n_words": F.size(words).cast("long"), "__text": key})
    return counted.join(found, F.col("__text") == F.col("__key"), "left").withColumn("contamination", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("__found.item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )).drop("__key", "__found", "__n_words", "__text")
