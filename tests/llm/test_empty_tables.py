"""Every corpus job over tables without rows: the same columns, and no row."""

import pytest

import corpus_pipeline
from strata.llm import queries
from strata.runs import Run

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]
JOBS = [queries.quality_rules, queries.url_filters, queries.ngram_jaccard_join, queries.quality_classifier,
        queries.language_id, queries.benchmark_decontamination, queries.personal_data, queries.document_packing,
        queries.html_extraction, queries.line_dedup, queries.token_counts, queries.embedding_whitening,
        queries.hard_negatives, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_folder(spark, data_root):
    folder = Run(spark).path("empty")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_rows_in_no_rows_out(spark, empty_folder, job):
    out = job(spark, empty_folder)
    assert out.columns and out.isEmpty()
