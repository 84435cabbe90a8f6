"""Hard negatives for contrastive training: near vectors of another label, exactly ranked.

Every vector is rotated and kept as one bit per dimension, together with its
alignment, which is its inner product with the unit vector that the bits stand
for. Bit counts give an anchor's inner product with those bits, and by the
Cauchy-Schwarz inequality what the bits leave out can only add so much. The
true score lies in that interval for certain, so a vector is passed over only
if it cannot matter; all others are scored in whole numbers.

Anchors meet all rows in blocks: rows are dealt into tiles, and every block of
anchors visits each tile once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import saved
from strata.llm.vectors import finite, usual_length, whole_numbers

#: Rows and anchors in a block, row blocks in a tile, bits to which a rotated anchor is rounded.
ROWS, ANCHORS, BLOCKS, PLANES = 4096, 256, 64, 6
NONE = np.iinfo(np.int64).min
BLOCK = "size int, ids binary, labels binary, vectors binary, positives binary"
CODES = "bits binary, aligned binary, rest binary"
SPARE = 1e-9  # share of the lengths' product that covers rounding


def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(length, length)))[0]


def packed(signs: np.ndarray) -> np.ndarray:
    """Bits along the last axis, in 64-bit words."""
    missing = -signs.shape[-1] % 64
    return np.packbits(np.pad(signs, [(0, 0)] * (signs.ndim - 1) + [(0, missing)]), axis=-1).view(np.uint64)


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bits, alignment with the unit vector they stand for, length of what that leaves out) of each vector."""
    turned = x @ turn
    aligned = np.abs(turned).sum(1) / np.sqrt(x.shape[1])
    return packed(turned > 0), aligned, np.sqrt(np.maximum((turned ** 2).sum(1) - aligned ** 2, 0))


def intervals(anchors: np.ndarray, turn: np.ndarray, bits: np.ndarray, aligned: np.ndarray,
              rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds (anchors by rows) between which the inner products lie."""
    turned, length = anchors @ turn, anchors.shape[1]
    low = turned.min(1, keepdims=True)
    unit = np.maximum((turned.max(1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-300)
    levels = np.rint((turned - low) / unit).astype(np.int64)
    lost = np.sqrt(((turned - low - levels * unit) ** 2).sum(1, keepdims=True))
    counts = np.zeros((len(anchors), len(bits)))
    for b in range(PLANES):
        plane = packed(levels >> b & 1 == 1)
        for word in range(bits.shape[1]):
            counts += np.bitwise_count(plane[:, None, word] & bits[None, :, word]) * float(1 << b)
    ones = np.bitwise_count(bits).sum(1).astype(float)
    with_bits = (2 * (unit * counts + low * ones) - (unit * levels.sum(1, keepdims=True) + low * length)) / length ** 0.5
    size = (turned ** 2).sum(1, keepdims=True)
    beside = np.sqrt(np.maximum(size - np.maximum(np.abs(with_bits) - lost, 0) ** 2, 0))
    reach = aligned * lost + beside * rest + SPARE * np.sqrt(size) * (aligned + rest) + SPARE
    return aligned * with_bits - reach, aligned * with_bits + reach


def best(group: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k items of each group, higher scores and then smaller ids first."""
    order = np.lexsort((ident, -score, group))
    own = group[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    return order[np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own)))) < k]


def _blocks(rows: DataFrame, length: int, size: int, k: int, codes: bool) -> DataFrame:
    """Rows (id, label, x, positives) side by side in blocks of up to `size`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(length)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at: at + size]
                x = np.stack(part["x"]).astype(np.int64)
                if length * int(np.abs(x).max()) ** 2 >= 1 << 53:
                    raise ValueError("vectors too long for exact scores; use a smaller scale")
                positives = np.full((len(part), k), NONE)
                for i, p in enumerate(part["positives"]):
                    positives[i, : len(p)] = p
                own = [part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), x.astype(np.int32), positives]
                own += encode(x.astype(float), turn) if codes else []
                yield pd.DataFrame([[len(part), *(a.tobytes() for a in own)]])

    return rows.select("id", "label", "x", "positives").mapInPandas(run, BLOCK + (f", {CODES}" if codes else ""))


class _Search:
    """The best rows for one block of anchors so far: for each anchor, or for each of its positives."""

    def __init__(self, row, length: int, k: int, share: tuple[int, int] | None):
        self.ids, self.labels = np.frombuffer(row.a_ids, np.int64), np.frombuffer(row.a_labels, np.int64)
        self.x = np.frombuffer(row.a_vectors, np.int32).reshape(-1, length).astype(float)
        self.positives = np.frombuffer(row.a_positives, np.int64).reshape(len(self.x), -1)
        self.k, self.share, self.turn = k, share, rotation(length)
        self.wanted = self.positives if share else np.zeros((len(self.x), 1), np.int64)
        self.least = np.full(self.wanted.shape, -np.inf)  # scores below can no longer be among the first k
        if share:
            self.least = np.where(self.wanted == NONE, np.inf, self.wanted * (share[0] / share[1]) - 1)
        self.found = [np.empty(0, np.int64)] * 3

    def add(self, row) -> None:
        ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        x = np.frombuffer(row.vectors, np.int32).reshape(len(ids), -1)
        codes = np.frombuffer(row.bits, np.uint64).reshape(len(ids), -1)
        low, high = intervals(self.x, self.turn, codes, np.frombuffer(row.aligned), np.frombuffer(row.rest))
        same = self.labels[:, None] == labels
        fits = (~same & (low <= self.wanted.max(1, keepdims=True)) if self.share
                else same & (self.ids[:, None] != ids)) & (high >= self.least.min(1, keepdims=True))
        some = np.flatnonzero(fits.any(0))
        scores = (self.x @ x[some].T.astype(float)).astype(np.int64)
        anchor, at = np.nonzero(fits[:, some])
        score, ident = scores[anchor, at], ids[some[at]]
        new = []
        for j in range(self.wanted.shape[1]):
            fit = score >= self.least[anchor, j]
            if self.share:
                positive = self.wanted[anchor, j]
                fit &= (score <= positive) & (self.share[1] * score >= self.share[0] * positive)
            new.append((anchor[fit] * self.wanted.shape[1] + j, score[fit], ident[fit]))
        group, score, ident = (np.concatenate([old, *part]) for old, part in zip(self.found, zip(*new), strict=True))
        kept = best(group, score, ident, self.k)
        self.found = [group[kept], score[kept], ident[kept]]
        full = np.bincount(self.found[0], minlength=self.least.size) == self.k
        worst = np.full(self.least.size, np.inf)
        np.minimum.at(worst, self.found[0], self.found[1])
        self.least = np.where(full, worst, self.least.ravel()).reshape(self.least.shape)

    def result(self) -> pd.DataFrame:
        group, score, ident = self.found
        anchor, place = np.divmod(group, self.wanted.shape[1])
        return pd.DataFrame({"anchor": self.ids[anchor], "place": place, "score": score, "id": ident})


def _nearest(anchors: DataFrame, tiles: DataFrame, count: int, length: int, k: int,
             share: tuple[int, int] | None = None) -> DataFrame:
    """(anchor, place, rank, id, score): the first k rows of the same label, or of others for each positive."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = None
        for batch in batches:
            for row in batch.itertuples():
                if search is None or row.a_ids != search.ids.tobytes():
                    if search:
                        yield search.result()
                    search = _Search(row, length, k, share)
                search.add(row)
        if search:
            yield search.result()

    visiting = _blocks(anchors, length, ANCHORS, k, codes=False).select(
        *[F.col(c.split()[0]).alias(f"a_{c.split()[0]}") for c in BLOCK.split(", ")],
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("tile"))
    # Both sides grow with the rows, and the anchors' blocks are repeated for each tile: neither may be broadcast.
    found = visiting.join(tiles.hint("merge"), "tile").drop("tile").mapInPandas(run, "anchor long, place int, score long, id long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, scale: int = 256, k: int = 5, share: tuple[int, int] = (80, 100),
                        id_col: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), up to k negatives per positive.

    Scores are inner products of the vectors with each entry times `scale` and
    rounded down; equal scores are ranked by smaller id. The positives of a row
    for which `anchor` holds are the k best other rows of its label. Their
    negatives are the best rows of other labels that score no more than the
    positive and at least share[0] / share[1] of it. Rows with a null id or
    label take no part, nor do those whose vector is null, holds null or
    non-finite entries, or has another number of entries than most. A row is
    never a positive of its own id; other repeated rows are found as often as they occur.
    """
    usable = rows.where(finite(F.col(vector)) & F.col(label).isNotNull() & F.col(id_col).isNotNull())
    length = max(1, usual_length(usable, vector))
    usable = usable.where(F.size(vector) == length).select(
        F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        whole_numbers(F.col(vector), scale).alias("x"), F.expr("array()").cast("array<long>").alias("positives"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"))
    blocks = saved(_blocks(usable, length, ROWS, k, codes=True).withColumn("number", F.monotonically_increasing_id()))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, min(blocks.count(), tasks), blocks.count() // BLOCKS)
    tiles = blocks.withColumn("tile", F.pmod(F.hash("number"), F.lit(count))).drop("number", "size", "positives")
    anchors = saved(usable.where("anchor").drop("anchor").dropDuplicates(["id"]))
    positives = saved(_nearest(anchors, tiles, count, length, k))
    scored = positives.groupBy("anchor").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))
    again = anchors.drop("positives").join(scored.hint("merge"), F.col("id") == F.col("anchor")).drop("anchor")
    negatives = _nearest(again, tiles, count, length, k, share)
    known = positives.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    return negatives.join(known.hint("merge"), ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
