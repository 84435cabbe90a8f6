"""Token counts against the tokenizer's library, vector operators against brute force. All rows are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.hard_negatives import encode, intervals, mine_hard_negatives, rotation
from strata.llm.queries import byte_tokenizer, embedding_whitening, hard_negatives, token_counts
from strata.llm.spectrum import characteristic_polynomial, largest_roots, null_vectors
from strata.llm.token_counts import TokenCounter, count_tokens
from strata.llm.whitening import fit_whitening, whiten

ODD = [None, [], [1.0, 2.0], [float("nan"), 1.0, 0.0], [None, 1.0, 0.0], [float("inf"), 1.0, 0.0]]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    pieces = ["'", "s", "re", "'ll", "'S", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "a", "12", "!", "é", "中文",
              "😀", "Ⅷ", "́", "<|endoftext|>", " the", "ing", "----", "\x00"]
    texts = ["", "word " * 300_000, " " * 1_100_000 + "x", "ab" * 200_000, *("a" * n for n in range(40))]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdeinorst", k=50)) for _ in range(500)]
    library = Tokenizer.from_file(byte_tokenizer())
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "n_tokens long, text string")
    got = count_tokens(rows.withColumn("id", F.col("n_tokens")), byte_tokenizer()).collect()
    assert {r.id: r.n_tokens for r in got} == {-1: 0, **dict(enumerate(want))}
    assert count_tokens(rows.limit(0), byte_tokenizer()).count() == 0


def test_token_counter_refuses_other_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter(os.path.join(os.path.dirname(byte_tokenizer()), "word_bpe_49k.json"))


def test_token_count_columns(spark, data_root):
    got = token_counts(spark, os.path.join(data_root, "odd")).where("n_tokens > n_bytes OR over_limit <> (n_tokens > 1024)")
    assert got.count() == 0


def test_spectrum_of_small_matrices(spark):
    for matrix, roots in (([[2, 0, 0], [0, 2, 0], [0, 0, 5]], [5, 2, 2]), ([[1, 1], [1, 1]], [2]), ([[0]], []), ([[7]], [7]),
                          ([[0, 0, 1], [0, 3, 0], [1, 0, 0]], None)):
        polynomial = characteristic_polynomial(spark, matrix)
        assert [round(x) for x in np.poly(np.array(matrix, float))[::-1]] == polynomial
        if roots is not None:
            found, shift = largest_roots(polynomial, sum(matrix[i][i] for i in range(len(matrix))), 16)
            assert [x / 2 ** shift for x in found] == roots
            v = null_vectors(matrix, found, shift)
            assert np.allclose(v @ np.array(matrix, float), np.array(roots)[:, None] * v, atol=1e-14)
            assert np.allclose(v @ v.T, np.eye(len(v)), atol=1e-14)


def test_whitening_of_made_up_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 3)) * [3, 1, 0.2] + 4000).round(2).tolist()
    rows = spark.createDataFrame([*enumerate(vectors + vectors[:50] + ODD)], "vec_id long, embedding array<double>")
    model = fit_whitening(rows, most=2)
    got = {r.vec_id: r.whitening for r in whiten(rows, model).collect()}
    assert sorted(got) == list(range(350))
    x = np.floor(64 * np.array(vectors)).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov((distinct - distinct.mean(0)).T, bias=True))
    assert model.n == len(distinct) and np.allclose(model.explained, values[:0:-1] / values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    for i, row in enumerate(x):
        apart = model.n * row - distinct.sum(0)
        assert got[i].deviation == sum(int(v) ** 2 for v in apart)
        want = np.abs(apart / model.n @ axes[:, :0:-1] / np.sqrt(values[:0:-1]))
        assert np.allclose(np.abs(got[i].whitened), want, atol=1e-6)
    for few in (rows.limit(0), rows.where("vec_id = 1"), rows.where("vec_id >= 350 AND vec_id < 352")):
        assert whiten(few, fit_whitening(few)).where("size(whitening.whitened) > 0").count() == 0


def test_whitened_columns(spark, data_root):
    got = embedding_whitening(spark, os.path.join(data_root, "odd"))
    assert [c for c, _ in got.dtypes] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    row = got.agg(F.min("component"), F.max("component"), F.max("identity_error"), F.count("deviation") - F.count("*")).first()
    assert (row[0], row[1], row[3]) == (1, 16, 0) and row[2] < 1e-4


def brute_negatives(rows, every, scale=256):
    rows = [(i, y, np.floor(scale * np.array(v, float)).astype(int)) for i, y, v in rows]
    found = []
    for i, y, v in rows:
        if i % every == 0:
            ranked = sorted((-int(v @ w), j, z) for j, z, w in rows if j != i)
            for s, j, _ in [r for r in ranked if r[2] == y][:5]:
                fit = [r for r in ranked if r[2] != y and -80 * s <= -100 * r[0] <= -100 * s][:5]
                found += [(i, j, n + 1, k, -s, -t) for n, (t, k, _) in enumerate(fit)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(4, 70))
    rows = [(i, int(rng.integers(3)), (middle[i % 4] + 0.3 * rng.normal(size=70)).round(3).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(90)]  # a vector that many rows share
    odd = [(1000 + 10 * i, 1, v) for i, v in enumerate(ODD)] + [(None, 1, rows[0][2]), (1100, None, rows[0][2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(5)
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute_negatives(rows, 10) and len(got) > 500
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_broadcast_no_vectors(spark):
    table = spark.createDataFrame([(i, i % 2, [1.0 * i, 2.0]) for i in range(40)],
                                  "vec_id long, label int, embedding array<double>")
    plan = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_intervals_hold_every_score():
    rng = np.random.default_rng(7)
    x = np.rint(rng.normal(size=(500, 100)) * 50)
    x[:20] = x[0] * np.arange(-5, 15)[:, None]
    turn = rotation(100)
    low, high = intervals(x[:60], turn, *encode(x, turn))
    score = x[:60] @ x.T
    assert (low <= score).all() and (score <= high).all()
    assert (high < np.square(x[:60]).sum(1, keepdims=True) * 0.9).mean() > 0.5  # and tell most rows from a near copy


def test_hard_negatives_of_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.label is not None and r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    assert sorted(map(tuple, hard_negatives(spark, folder).collect())) == brute_negatives(rows, 100)
