"""Vectorized hashing of texts in numpy, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK = 1 << 17  # words hashed at once, which bounds memory for very long texts
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow(size: int) -> None:
    """Make the tables of powers of the base, and of its inverse modulo 2**64, at least this long."""
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, 2 * len(_powers), 1 << 16)
        one = np.ones(1, np.uint64)
        back = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([one, np.full(size - 1, _BASE)]), dtype=np.uint64)
        _inverse = np.cumprod(np.concatenate([one, np.full(size - 1, back)]), dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_runs(words: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash for every run of n consecutive words, in order."""
    parts = [_runs(words[i: i + _BLOCK + n - 1], n) for i in range(0, max(len(words) - n + 1, 0), _BLOCK)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _runs(words: list[bytes], n: int) -> np.ndarray:
    codes = np.frombuffer(b" ".join(words), np.uint8)
    _grow(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * _powers[: len(codes)], out=sums[1:])
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    first, last = starts[: len(words) - n + 1], ends[n - 1:]
    return mix((sums[last] - sums[first]) * _inverse[first])


def byte_grams(text: str | None, n: int, bits: int) -> Iterator[np.ndarray]:
    """Buckets below 2**bits of every run of n bytes of the text, ASCII lower-cased, white space as one space."""
    padded = b" " + b" ".join(words_of(text)) + b" "
    step = 1 << 20
    for at in range(0, max(len(padded) - n + 1, 0), step):
        codes = np.frombuffer(padded[at: at + step + n - 1], np.uint8).astype(np.uint32)
        h = np.zeros(len(codes) - n + 1, np.uint32)
        for k in range(n):
            h = h * np.uint32(0x01000193) ^ codes[k: len(codes) - n + 1 + k]
        yield (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
