"""Exact spectra of symmetric integer matrices: characteristic polynomial, its largest roots and their vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Bits to which the largest root is found; other roots get the same absolute precision.
ROOT_BITS = 160


def is_prime(n: int) -> bool:
    """Exact below 3,215,031,751."""
    if n < 11:
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n % 2 == 1 and all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos))
                              for a in (2, 3, 5, 7))


def primes_below(top: int) -> Iterator[int]:
    return (n for n in range(top - 1, 1, -1) if is_prime(n))


def hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Matrices (k, d, d), each modulo its own prime of p (k, 1), made zero below the first subdiagonal by similarity."""
    a, every, d = a.copy(), np.arange(len(a)), a.shape[1]
    for m in range(1, d - 1):
        pivot = m + (a[:, m:, m - 1] != 0).argmax(1)
        a[every, pivot], a[:, m] = a[:, m].copy(), a[every, pivot]
        a[every, :, pivot], a[:, :, m] = a[:, :, m].copy(), a[every, :, pivot]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, m, m - 1], p[:, 0], strict=True)])
        times = a[:, m + 1:, m - 1] * inverse[:, None] % p
        a[:, m + 1:] = (a[:, m + 1:] - times[:, :, None] * a[:, None, m] % p[:, None]) % p[:, None]
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1:] * times[:, None] % p[:, None]).sum(2)) % p
    return a


def polynomials_modulo(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The characteristic polynomials (k, d + 1), constant first, of matrices modulo primes below 2**31."""
    h, d = hessenberg(a, p), a.shape[1]
    made = np.zeros((d + 1, len(a), d + 1), np.int64)
    made[0, :, 0] = 1
    for k in range(1, d + 1):
        made[k, :, 1:] = made[k - 1, :, :-1]
        path = np.ones((len(a), 1), np.int64)
        for i in range(k - 1, -1, -1):
            made[k] = (made[k] - h[:, i, k - 1, None] * path % p * made[i]) % p
            path = path * (h[:, i, i - 1, None] if i else 0) % p
    return made[d]


def characteristic_polynomial(spark: SparkSession, m: list[list[int]]) -> list[int]:
    """Coefficients, constant first, for a positive semidefinite integer matrix.

    Spark's tasks find the polynomial modulo enough primes to tell its
    coefficients apart, and the Chinese remainder theorem joins them.
    """
    d = len(m)
    bits = d * (sum(m[i][i] for i in range(d)) + 1).bit_length() + 1
    found = primes_below(1 << 31)
    primes = [next(found) for _ in range(bits // 30 + 1)]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = np.array(m, object)
        for rows in batches:
            for at in range(0, len(rows), 32):
                p = rows["prime"].to_numpy()[at: at + 32]
                own = np.stack([(exact % int(q)).astype(np.int64) for q in p])
                yield pd.DataFrame({"prime": p, "rests": list(polynomials_modulo(own, p[:, None]))})

    tasks = max(1, min(len(primes) // 8, spark.sparkContext.defaultParallelism))
    rests = {r.prime: r.rests for r in spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
             .mapInPandas(reduce, "prime long, rests array<long>").collect()}
    product = math.prod(primes)
    shares = [(q, product // q * pow(product // q, -1, q)) for q in primes]
    sums = [sum(share * rests[q][k] for q, share in shares) % product for k in range(d + 1)]
    return [x - product if 2 * x > product else x for x in sums]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed a whole number, for a polynomial with real roots only: its sign changes seen from there."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], bound: int, most: int) -> tuple[list[int], int]:
    """(roots, s): the largest positive roots times 2**s, falling and rounded up, of a polynomial with real roots.

    `bound` is at least the largest root. Intervals are halved until each holds
    one root, or roots too close to tell apart, which then come out equal.
    """
    shift = max(0, ROOT_BITS - bound.bit_length())
    d = len(polynomial) - 1
    scaled = [c << shift * (d - k) for k, c in enumerate(polynomial)]
    found: list[int] = []
    open_parts = [(0, bound << shift, roots_above(scaled, 0), 0)]
    while open_parts and len(found) < most:
        low, high, above_low, above_high = open_parts.pop()
        inside = above_low - above_high
        if inside == 1:
            sign = value(scaled, high)
            while sign and high - low > 1:
                middle = (low + high) // 2
                here = value(scaled, middle)
                low, high = (low, middle) if here == 0 or (here > 0) == (sign > 0) else (middle, high)
                sign = here if high == middle else sign
        if inside == 1 or inside and high - low <= 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            open_parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most], shift


def null_vectors(m: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """Unit eigenvectors, one row per root, by inverse iteration in decimal arithmetic of enough digits."""
    d, made = len(m), []
    digits = len(str(max(roots, default=0))) + 30
    with localcontext() as context:
        context.prec = 2 * digits
        exact = np.array([[Decimal(x) for x in row] for row in m], object)
        tiny = Decimal(10) ** -digits
        for number, root in enumerate(roots):
            a = exact.copy()
            a[np.arange(d), np.arange(d)] -= Decimal(root) / (1 << shift)
            order = np.arange(d)
            for k in range(d):
                pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
                a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
                a[k, k] = a[k, k] or tiny
                a[k + 1:, k] /= a[k, k]
                a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
            v = np.array([Decimal(1 + (i * (number + 3) + number) % (d + 1)) for i in range(d)], object)
            for _ in range(3):
                v = v[order]
                for k in range(1, d):
                    v[k] -= a[k, :k] @ v[:k]
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k < d - 1 else 0)) / a[k, k]
                for other in made:
                    v = v - other * (other @ v)
                v = v / (v @ v).sqrt()
            made.append(v)
        return np.array([[float(x) for x in v] for v in made]).reshape(len(made), d)
