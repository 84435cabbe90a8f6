"""Removal of boilerplate lines, common on their own site, and of long passages that other pages hold too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import saved

#: Boilerplate lines are broadcast up to this many, and joined through a shuffle beyond.
BROADCAST_LINES = 1_000_000


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.02,
                           min_pages: int = 5, passage_words: int | None = 50) -> DataFrame:
    """docs with a struct column `line_dedup`: text without boilerplate and repeated passages, and n_dropped.

    A line is boilerplate where more than `max_share` of the host's pages, and
    at least `min_pages`, contain it. Pages with the same text count as one,
    so copies of a page do not condemn its lines. A line of more than
    `passage_words` words is a passage: of all pages that hold it, on any host,
    one keeps it and the others lose it; None leaves passages alone. The page
    that keeps it is one on whose host it is no boilerplate, if there is any. A page that would lose every
    word keeps its text: being a copy as a whole is for near-duplicate removal
    to judge. Rows without a host form one site; null texts stay null. Every row
    comes back once, and a column called `line_dedup` is replaced.
    """
    lines = F.split(F.col(text), "\n")
    worded = lambda x: x.rlike(r"[^\x20\x09-\x0D]")
    hashed = lambda x: F.xxhash64(F.rtrim(x))
    n_words = lambda x: F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))
    long = lambda x: F.lit(False) if passage_words is None else n_words(x) > passage_words
    pages = (docs.where(F.col(text).isNotNull())
             .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"),
                     F.array_distinct(F.transform(F.filter(lines, worded), hashed)).alias("lines"),
                     F.array_distinct(F.transform(F.filter(lines, long), hashed)).alias("passages"))
             .groupBy("host", "page").agg(F.first("lines").alias("lines"), F.first("passages").alias("passages")))
    pages = saved(pages)
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = (pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
              .where(F.col("count") >= min_pages))
    # At most (lines per page) / max_share lines of a host can pass, so a host's list is small.
    listed = saved(common.join(totals, common["host"].eqNullSafe(totals["host"])).drop(totals["host"])
                   .where(F.col("count") > max_share * F.col("pages")).select("host", "line"))
    size = listed.count()
    sites = listed.groupBy("host").agg(F.collect_list("line").alias("boilerplate")).select(
        F.struct("host", "boilerplate").alias("__site"))
    sites = F.broadcast(sites) if size <= BROADCAST_LINES else sites

    held = pages.select("host", "page", F.explode("passages").alias("line"))
    gone = listed.select(F.struct("host", "line").alias("gone"))
    gone = F.broadcast(gone) if size <= BROADCAST_LINES else gone
    held = saved(held.join(gone, (held["line"] == F.col("gone.line")) & held["host"].eqNullSafe(F.col("gone.host")), "left")
                 .select("page", "line", F.col("gone").isNull().alias("free")))
    repeated = saved(held.groupBy("line").agg(F.min(F.when(F.col("free"), F.col("page"))).alias("free_page"),
                                              F.min("page").alias("first"), F.max("page").alias("last"))
                     .where("first <> last OR free_page IS NULL")
                     .select("line", F.coalesce("free_page", "first").alias("keeper"), F.expr("free_page IS NULL AS spared")))
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_LINES else repeated
    told = saved(held.join(repeated, "line").where("page <> keeper OR spared").groupBy("page").agg(
        F.collect_set(F.expr("CASE WHEN page <> keeper THEN line END")).alias("passages"),
        F.collect_set(F.expr("CASE WHEN page = keeper THEN line END")).alias("spared")))
    size = told.agg(F.sum(F.size("passages") + F.size("spared"))).first()[0] or 0
    told = told.select(F.struct("page", "passages", "spared").alias("__page"))
    told = F.broadcast(told) if size <= BROADCAST_LINES else told

    listed_in = lambda column, x: F.coalesce(F.array_contains(column, hashed(x)), F.lit(False))
    kept = F.filter(lines, lambda x: ~(worded(x) & ~listed_in("__page.spared", x) & (
        listed_in("__site.boilerplate", x) | listed_in("__page.passages", x))))
    joined = (docs.join(sites, F.col(host).eqNullSafe(F.col("__site.host")) & F.col("__site").isNotNull(), "left")
              .join(told, F.xxhash64(text) == F.col("__page.page"), "left"))
    known = joined.withColumn("__kept", F.when(F.col("__site").isNotNull() | F.col("__page").isNotNull(), kept))
    some = F.coalesce(F.exists("__kept", worded), F.lit(False))
    return known.withColumn("line_dedup", F.struct(
        F.when(some, F.array_join("__kept", "\n")).otherwise(F.col(text)).alias("text"),
        F.when(some, F.size(lines) - F.size("__kept")).otherwise(0).cast("long").alias("n_dropped"),
    )).drop("__site", "__page", "__kept")
