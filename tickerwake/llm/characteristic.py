"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue, as a scatter matrix.  Its
polynomial is found modulo many primes, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem.  All its roots are real, so the signs
of its coefficients count them: as many are greater than t as the polynomial,
shifted by t, changes sign.  Halving intervals by that count isolates the roots,
multiple ones included.
"""

from __future__ import annotations

import functools
import math

import numpy as np

PRECISION = 80  # bits of a root that are right


def primes_below(limit: int, product: int) -> list[int]:
    """The greatest primes below ``limit``, as many as it takes to multiply to more than ``product``."""
    sieve = np.ones(math.isqrt(limit) + 1, bool)
    for i in range(2, math.isqrt(len(sieve)) + 1):
        sieve[i * i :: i] &= not sieve[i]
    small = np.flatnonzero(sieve)[2:]
    found, total = [], 1
    while total <= product:
        limit -= 1
        if (limit % small).all():
            found.append(limit)
            total *= limit
    return found


def coefficient_bound(matrix: np.ndarray) -> int:
    """More than twice any coefficient: each sums products of eigenvalues, which are largest when all are equal."""
    n, trace = len(matrix), max(int(np.trace(matrix)), 1)
    return 2 * max(math.comb(n, k) * (-(-trace // n)) ** k for k in range(n + 1)) + 1


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The coefficients of det(xI - matrix) modulo each prime below 2**31, constant first; a row for each prime."""
    n, p = len(matrix), primes.astype(np.int64)[:, None]
    every = np.arange(len(primes))
    h = np.array([(matrix % int(prime)).astype(np.int64) for prime in primes]).reshape(len(primes), n, n)
    for k in range(n - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1].copy()
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1].copy()
        inverse = [pow(int(value), -1, int(prime)) if value else 0 for value, prime in zip(h[:, k + 1, k], primes, strict=True)]
        factors = h[:, k + 2 :, k] * np.array(inverse)[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] - factors[:, :, None] * h[:, k + 1, None] % p[:, :, None]) % p[:, :, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factors[:, None] % p[:, :, None]).sum(axis=2)) % p
    parts = np.zeros((n + 1, len(primes), n + 1), np.int64)  # the polynomials of the leading blocks
    parts[0, :, 0] = 1
    for k in range(n):
        parts[k + 1, :, 1:] = parts[k, :, :-1]
        below = np.ones(len(primes), np.int64)
        for i in range(k, -1, -1):
            parts[k + 1] = (parts[k + 1] - (h[:, i, k] * below % p[:, 0])[:, None] * parts[i]) % p
            below = below * h[:, i, i - 1] % p[:, 0] if i else below
    return parts[n]


def join_remainders(remainders: np.ndarray, primes: list[int]) -> list[int]:
    """The integers, negative ones too, that leave the remainders; a row of them for each prime."""
    product = math.prod(primes)
    weights = [product // prime * pow(product // prime, -1, prime) for prime in primes]
    whole = [sum(int(r) * w for r, w in zip(column, weights, strict=True)) % product for column in remainders.T]
    return [value - product if 2 * value > product else value for value in whole]


def _scaled(polynomial: list[int], bits: int) -> list[int]:
    """The polynomial whose roots are 2**bits times as large."""
    n = len(polynomial) - 1
    return [c << bits * (n - i) for i, c in enumerate(polynomial)]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at``."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, greatest first, each as ``(m, bits)`` for m / 2**bits.

    Fewer if the polynomial has fewer positive roots; a multiple root is repeated.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    top = 1 << max(-polynomial[-2], 1).bit_length() if len(polynomial) > 1 else 1  # above the sum of the roots
    above = functools.cache(lambda at, bits: _roots_above(_scaled(polynomial, bits), at))
    roots = []
    for rank in range(1, min(count, len(polynomial) - 1) + 1):
        low, high, bits = 0, top, 0  # low / 2**bits < root <= high / 2**bits
        while high - low > 1 or low.bit_length() < PRECISION:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            if above(low, bits) - above(high, bits) == 1:
                low, high, bits = _refine(polynomial, low, high, bits)
                break
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle, bits) >= rank else (low, middle)
        roots.append((high, bits))
    return roots


def _refine(polynomial: list[int], low: int, high: int, bits: int) -> tuple[int, int, int]:
    """Narrow an interval with a single root by the sign of the polynomial."""

    def sign(at: int, bits: int) -> int:
        value = 0
        for i, c in enumerate(reversed(polynomial)):
            value = value * at + (c << bits * i)
        return (value > 0) - (value < 0)

    beyond = sign(high, bits)
    if beyond == 0:
        return high - 1, high, bits
    while high - low > 1 or low.bit_length() < PRECISION:
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        low, high = (low, middle) if sign(middle, bits) in (0, beyond) else (middle, high)
    return low, high, bits


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector for each root, as rows, by inverse iteration in extended precision.

    The greatest entry of each is positive.  Those of a multiple root are at right angles.
    """
    n = len(matrix)
    found = np.zeros((0, n), np.longdouble)
    start = np.random.default_rng(7)
    for root, bits in roots:
        shifted = (matrix * (1 << bits) - np.diag([root] * n).astype(object)).astype(np.longdouble)
        shifted /= np.abs(shifted).max() or 1
        vector = start.normal(size=n).astype(np.longdouble)
        for _ in range(4):
            for _ in range(2):
                vector = vector - found.T @ (found @ vector)
            vector = _solve(shifted, vector / np.sqrt(vector @ vector))
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.sqrt(vector @ vector)
        found = np.vstack([found, vector * np.sign(vector[np.abs(vector).argmax()])])
    return found.astype(float)


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination; a pivot of zero, which an exact eigenvalue gives, counts as a tiny one."""
    rows = np.column_stack([matrix, right])
    n, tiny = len(matrix), np.finfo(np.longdouble).eps
    for k in range(n):
        pivot = k + np.abs(rows[k:, k]).argmax()
        rows[[k, pivot]] = rows[[pivot, k]]
        if abs(rows[k, k]) < tiny:
            rows[k, k] = tiny
        rows[k + 1 :] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k])
    out = np.zeros(n, np.longdouble)
    for k in range(n - 1, -1, -1):
        out[k] = (rows[k, n] - rows[k, k + 1 : n] @ out[k + 1 :]) / rows[k, k]
    return out / np.abs(out).max()
