"""The whole pipeline over a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.queries import read


def test_packed_documents_come_from_the_corpus_once_and_whole(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed, docs = corpus_pipeline.run(spark, folder).cache(), read(spark, folder, "documents")
    per_doc = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole"))
    assert per_doc.where("n <> whole").isEmpty()
    assert per_doc.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    # One of several exact copies stays at most, and most good documents do.
    left = docs.join(per_doc, "doc_id")
    assert left.groupBy("text").count().where("count > 1").isEmpty()
    good = read(spark, folder, "labels").where("quality = 1 AND toxic = 0").join(docs, "doc_id")
    distinct = good.select("text").distinct().count()
    assert good.join(per_doc, "doc_id").count() >= 0.7 * distinct
