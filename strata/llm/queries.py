"""Ready-made corpus jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contamination
from strata.llm.hard_negatives import mine_hard_negatives
from strata.llm.html_extraction import default_model, extract_main_text
from strata.llm.language_id import identify_language, train_language
from strata.llm.line_dedup import drop_boilerplate_lines
from strata.llm.ngram_join import link_documents
from strata.llm.packing import pack_documents
from strata.llm.pii import KINDS, find_personal_data, train_spans
from strata.llm.quality_classifier import score_quality, train_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.token_counts import count_tokens
from strata.llm.training import held_out
from strata.llm.url_filters import UrlRule, host_reputation, judge_urls
from strata.llm.whitening import fit_whitening, whiten

URL_RULES = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"),
             UrlRule("org/fr/", "allow"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    judged = judge_quality(read(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    return judged.select("doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                             "n_repeat_words")],
                         (F.size(q["failed_base"]) > 0).alias("base_failed"), q["kept"].alias("kept"),
                         F.concat(q["failed_base"], q["failed_ratio"]).alias("failed_rules"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct 3-word runs and the group of near-identical texts it belongs to."""
    return link_documents(read(spark, folder, "documents"), n=3, percent=90)


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by explicit rules and then by the reputation of its host.

    A page's url ends its path with the number of the document taken from it; pages of documents labelled as low
    quality or toxic count as bad.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select("doc_id", F.expr("quality = 0 OR toxic = 1").alias("bad"))
    number = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]{1,18})(?:\.html|/)?(?:[?#]|$)", 1)
    labelled = pages.select("url", number.try_cast("long").alias("doc_id"))
    reputation = host_reputation(labelled.join(labels, "doc_id").select("url", "bad"))
    found = F.col("url_filter")
    return judge_urls(pages, reputation, URL_RULES).select(
        "page_id", *[found[c].alias(c) for c in ("host", "path", "rule", "verdict", "bad_rate", "bad_low")])


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being of good quality, by a classifier fitted on the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, read(spark, folder, "labels").select("doc_id", "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language as predicted from its text."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    answer = F.col("language")
    return identify_language(docs.select("doc_id", "text"), train_language(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), answer["lang"].alias("lang_pred"),
        answer["score"].alias("score"), answer["accepted"].alias("accepted"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in benchmark passages, the items they come from, and whether that taints it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, read(spark, folder, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        found["contaminated"].alias("contaminated"))


def byte_tokenizer() -> str:
    """The path of the byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, similar documents together."""
    return pack_documents(read(spark, folder, "documents"), byte_tokenizer()).drop("ids")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that are boilerplate on its source."""
    found = F.col("line_dedup")
    return drop_boilerplate_lines(read(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "source", found["text"].alias("text"), found["n_dropped"].alias("n_dropped"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts per kind, a checksum of the strict spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"), train_spans(spark))
    sure = F.filter("personal_data", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", "personal_data", sure.alias("sure")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(listed(F.col("sure")), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, without menus, adverts, comments and the like."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, default_model()).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counted = count_tokens(read(spark, folder, "documents").select("doc_id", "text"), byte_tokenizer())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the 16 strongest components of all distinct ones, scaled to unit variance.

    `deviation` is null where the exact number does not fit a long.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    found = whiten(rows, model).select("vec_id", F.col("whitening.deviation").try_cast("long").alias("deviation"),
                                       F.posexplode("whitening.whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near embeddings of other labels for one row in a hundred; one label in seven is first moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").withColumn("label", label)
    return mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
