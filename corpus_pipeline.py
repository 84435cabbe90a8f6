"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. `folder` holds the side tables: labels and benchmark. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contamination
from strata.llm.line_dedup import drop_boilerplate_lines
from strata.llm.ngram_join import link_documents
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality, train_quality
from strata.llm.queries import byte_tokenizer, read
from strata.llm.scratch import saved

#: Ids of dropped copies are broadcast up to this many, and joined through a shuffle beyond.
BROADCAST_IDS = 2_000_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, takes for bad."""
    model = train_quality(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that are boilerplate on their source."""
    return _without_lines(docs, passage_words=None)


def _without_lines(docs: DataFrame, **rules) -> DataFrame:
    cleaned = drop_boilerplate_lines(docs, **rules).withColumn("text", F.col("line_dedup.text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-identical documents (four fifths of their 5-word runs shared).

    Long passages that the documents left have in common then stay in one of them. Dropped any earlier, they would
    leave near copies too different to be found. Rows that share a doc_id stay or go together; rows without one stay.
    """
    copies = saved(link_documents(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct())
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    return _without_lines(docs.join(copies, "doc_id", "left_anti").select(docs.columns), max_share=1)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    return found.where("NOT contamination.contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences, similar ones next to each other."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents; what each stage keeps is written and read again by the next."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
