"""Packing documents into fixed-length training sequences, similar documents next to each other.

Each document's hashed token vector is projected to three dimensions and placed
on a Hilbert curve. Sorting by the place on the curve brings similar documents
together; each partition of the sorted documents is then cut into full
sequences. What is left at a partition's end is cut into sequences whose
lengths are powers of two, so that nothing is padded.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import saved

DIMENSIONS, LEVELS = 3, 16
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


#: How byte-level tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(spec: dict) -> dict[bytes, int]:
    """A byte-level tokenizer's vocabulary by bytes; byte values without a printable character stand as U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
            if token not in special}


class Encoder:
    """Token ids of a text, as unsigned 32-bit integers.

    A merger built from the tokenizer's own vocabulary does the work, several
    times as fast; texts with a special token's string, or beyond the merger, go to the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.merger = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merge_ranks(spec), special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        ids = None if any(s in text for s in self.special) else self.merged(text)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids if ids is None else ids, np.uint32)

    def merged(self, text: str) -> list[int] | None:
        """The merger's ids; None for a text that it gives up on, such as one with a million spaces in a row."""
        try:
            return self.merger.encode_ordinary(text)
        except BaseException as e:
            if type(e).__name__ != "PanicException":
                raise
            return None


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places on a Hilbert curve of points (n, dimensions) with LEVELS-bit coordinates."""
    x = points.astype(np.int64).T.copy()
    for level in range(LEVELS - 1, 0, -1):
        bit = 1 << level
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(LEVELS - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(LEVELS - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def parts_of(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The batches in smaller parts, so that little of what is made from them is held at once."""
    for docs in batches:
        for i in range(0, len(docs), rows):
            yield docs.iloc[i: i + rows]


def _place(tokenizer: str, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        narrow = max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16
        axes = np.random.default_rng(3).normal(0, 1, (1 << 12, DIMENSIONS)).astype(np.float32)
        for docs in parts_of(batches):
            ids = [np.append(encoder.encode(t), np.uint32(end)) for t in docs["text"]]
            means = np.empty((len(ids), DIMENSIONS))
            for i, x in enumerate(ids):
                means[i] = axes[x * np.uint32(0x9E3779B1) >> np.uint32(20)].mean(0)
            scaled = np.clip((means + 1) / 2, 0, 1) * ((1 << LEVELS) - 1)
            yield pd.DataFrame({"place": hilbert_keys(scaled), "doc_id": docs["doc_id"].array, "narrow": narrow,
                                "ids": [x.astype("<u2" if narrow else "<u4").tobytes() for x in ids]})

    return run


def cut(pieces: list[tuple], sizes: list[int]) -> Iterator[list[tuple]]:
    """Deal (document, start, ids, total) pieces out to sequences of the given sizes, which add up to theirs."""
    rest = iter(pieces)
    piece = next(rest, None)
    for size in sizes:
        sequence = []
        while size:
            document, start, ids, total = piece
            sequence.append((document, start, ids[:size], total))
            if len(ids) > size:
                piece, size = (document, start + size, ids[size:], total), 0
            else:
                piece, size = next(rest, None), size - len(ids)
        yield sequence


def _pack(length: int):
    def rows(sequences: Iterator[list[tuple]], number: int) -> pd.DataFrame:
        out = []
        for sequence in sequences:
            offset = 0
            for document, start, ids, total in sequence:
                raw = ids.tobytes()
                out.append((document, start, len(ids), zlib.crc32(raw), total, number, offset, raw))
                offset += len(ids)
            number += 1
        return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, open_pieces, waiting = TaskContext.get().partitionId() << 40, [], 0
        for docs in parts_of(batches):
            named = docs["doc_id"].astype(object).where(docs["doc_id"].notna(), None)
            for document, narrow, raw in zip(named, docs["narrow"], docs["ids"], strict=True):
                ids = np.frombuffer(raw, "<u2" if narrow else "<u4").astype("<u4")
                open_pieces.append((document, 0, ids, len(ids)))
                waiting += len(ids)
            full = waiting // length
            sequences = list(cut(open_pieces, [length] * full + [waiting % length]))
            yield rows(iter(sequences[:full]), number)
            number, open_pieces, waiting = number + full, sequences[-1], waiting % length
        yield rows(cut(open_pieces, [1 << b for b in range(length.bit_length(), -1, -1) if waiting >> b & 1]), number)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of documents laid out in sequences of `length` tokens: where each piece comes from, where it lies, its ids.

    `tokenizer` is the path of a byte-level tokenizers file that every executor
    can read; the id `end` closes each document. Every token of every row lies in
    exactly one piece. A null or empty text is a document of the closing id
    alone, repeated rows are packed as often as they occur, and null ids stay
    null. Sequences shorter than `length`, a few per partition, have a power of
    two as length.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    placed = saved(named.mapInPandas(_place(tokenizer, end), "place long, doc_id long, narrow boolean, ids binary"))
    return (placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
            .select("doc_id", "narrow", "ids").mapInPandas(_pack(length), PIECES))
