"""Whitening embeddings by their exact covariance.

Entries are rounded to integers, so the covariance matrix, scaled, is one of
integers too.  Its characteristic polynomial is computed exactly: modulo many
primes in parallel tasks, by Hessenberg reduction, and put together by the
Chinese remainder theorem.  All its roots are real, so the signs of a shifted
polynomial's coefficients count the roots above a point (Descartes' rule), and
bisection finds each variance to any precision.  Inverse iteration in long
fixed-point numbers then gives the component of each variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.rows import packed, unpacked
from skyledger.session import scratch_path

SCALE = 256
# Variances are found to this many bits; components need twice as many.
BITS = 160
UNIT_BITS = 2 * BITS + 128
# Largest sum that 64-bit floating-point numbers hold exactly.
EXACT = 1 << 53


def integers(vector: Column, scale: int = SCALE) -> Column:
    """Each entry times ``scale``, rounded down; NULL for a vector that is NULL
    or has an entry that is NULL or not finite."""
    # A number that is not finite makes zero times it NaN.
    sound = F.forall(vector, lambda c: c.isNotNull() & (c.cast("double") * 0 == 0))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


@dataclass
class Whitening:
    n: int
    sums: list[int]           # of each dimension over all n vectors
    variances: list[float]    # by falling size
    components: np.ndarray    # one unit vector a row
    trace: float              # of the covariance matrix

    @property
    def explained(self) -> list[float]:
        return [v / self.trace for v in self.variances]


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of all pairs of entries, with a leading 1 as entry 0."""
    total = 0
    for batch in batches:
        x = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, 0), np.int64)
        x = np.column_stack([np.ones(len(x), np.int64), x])
        exact = len(x) * int(np.abs(x).max(initial=0)) ** 2 < EXACT
        x = x.astype(float if exact else object)
        total = total + (x.T @ x).astype(np.int64 if exact else object).astype(object)
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in total[i, j]]})


def scatter(vectors: DataFrame, width: int) -> np.ndarray:
    """Exact sums of products over all rows of ``x``, a matrix of Python integers
    with the number of rows at its start and the sums of each dimension beside it."""
    cells = (vectors.select("x").mapInPandas(_products, "i int, j int, value string")
             .groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    out = np.zeros((width + 1, width + 1), dtype=object)
    for i, j, value in cells:
        out[i, j] = out[j, i] = int(value)
    return out


def _is_prime(n: int) -> bool:
    """Miller-Rabin test, certain for odd n below 2^32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p`` below
    2^31, lowest first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        # Clear column k - 1 below row k by similarity transformations.
        found = np.flatnonzero(h[k:, k - 1])
        if not len(found):
            continue
        pivot = k + found[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), dtype=np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] -= h[k, k] * found[k] % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            found[k + 1] -= below * int(h[i, k]) % p * found[i] % p
        found[k + 1] %= p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a matrix of Python integers without
    negative eigenvalues.  Tasks share the primes."""
    size, trace = len(matrix), int(matrix.trace())
    # No coefficient exceeds those of equal eigenvalues.
    need = 2 + max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1)).bit_length()
    primes = []
    candidate = (1 << 31) - 1
    while 30 * len(primes) < need:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rests = [polynomial_modulo(matrix, p).tolist() for p in batch["p"].tolist()]
            yield pd.DataFrame({"p": batch["p"], "rests": rests})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rests = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
             .mapInPandas(solve, "p long, rests array<long>").collect())
    found, modulus = [0] * (size + 1), 1
    for p, own in rests:
        inverse = pow(modulus, -1, p)
        found = [a + modulus * ((r - a) * inverse % p) for a, r in zip(found, own)]
        modulus *= p
    return [a - modulus if 2 * a > modulus else a for a in found]


def _count_above(polynomial: list[int], at: int, shift: int) -> int:
    """How many roots exceed ``at`` / 2^``shift``, if all roots are real."""
    size = len(polynomial) - 1
    c = [a << shift * (size - k) for k, a in enumerate(polynomial)]
    for k in range(size):
        for i in range(size - 1, k - 1, -1):
            c[i] += at * c[i + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], at: int, shift: int) -> int:
    total, power = 0, 1
    for a in reversed(polynomial):
        total = total * at + a * power
        power <<= shift
    return (total > 0) - (total < 0)


def root(polynomial: list[int], rank: int) -> tuple[int, int]:
    """The root number ``rank`` (from 1, by falling size), which must be positive,
    of a monic polynomial with real roots: (a, s) for a / 2^s, less than one in
    2^``BITS`` above it."""
    # No root exceeds the sum of all; none is negative.
    low, high, shift = 0, max(1, -polynomial[-2]), 0
    above_low, above_high = len(polynomial), 0
    while not low or high - low << BITS > low:
        if high - low == 1:
            low, high, shift = 2 * low, 2 * high, shift + 1
        middle = (low + high) // 2
        if above_low - above_high == 1:
            # One root between: the sign tells on which side it lies.
            passed = _sign(polynomial, middle, shift) * (-1) ** above_high
            above = above_high + (passed < 0)
        else:
            above = _count_above(polynomial, middle, shift)
        if above >= rank:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, shift


def _dot(a: np.ndarray, b: np.ndarray) -> int:
    return int((a * b).sum()) >> UNIT_BITS


def _unit(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``v`` at right angles to ``others`` and of length 1."""
    v = (v << UNIT_BITS) // max(1, max(abs(int(a)) for a in v))
    for other in others:
        v = v - (_dot(v, other) * other >> UNIT_BITS)
    return (v << UNIT_BITS) // math.isqrt(int((v * v).sum()))


def component(matrix: np.ndarray, variance: tuple[int, int], others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of an integer matrix for an eigenvalue given to
    ``BITS`` bits, at right angles to ``others``, in fixed-point numbers with
    ``UNIT_BITS`` binary places.  ``others`` are the components before it, so
    that equal eigenvalues get different ones."""
    size = len(matrix)
    value, shift = variance
    left = matrix << UNIT_BITS
    left[np.diag_indices(size)] -= (value << UNIT_BITS) >> shift
    draw = Random(len(others))
    v = _unit(np.array([draw.getrandbits(64) + 1 for _ in range(size)], dtype=object), others)
    for _ in range(3):
        a = np.column_stack([left, v])
        for k in range(size):
            pivot = max(range(k, size), key=lambda i: abs(a[i, k]))
            a[[k, pivot]] = a[[pivot, k]]
            # An exact eigenvalue leaves nothing: take the least number instead.
            a[k, k] = a[k, k] or 1
            factors = (a[k + 1:, k] << UNIT_BITS) // a[k, k]
            a[k + 1:, k:] -= factors[:, None] * a[k, k:] >> UNIT_BITS
        v = a[:, size].copy()
        for k in range(size - 1, -1, -1):
            v[k] = (v[k] << UNIT_BITS) // a[k, k]
            v[:k] -= a[:k, k] * v[k] >> UNIT_BITS
        v = _unit(v, others)
    return v


def distinct_vectors(docs: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Each different sound vector once, as integers ``x``, read back from
    shared storage."""
    path = scratch_path(docs.sparkSession, "vectors")
    (packed(docs, x=integers(F.col(vector), scale)).select("x").filter("x IS NOT NULL").distinct()
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Whitening learned from the rows of ``x``, arrays of integers.

    At most ``components`` are found: those with a positive variance.  Without
    rows there are none.  All vectors need the same length.  The matrix is
    handled as a whole, which suits vectors of up to some hundred dimensions.
    """
    widths = [r[0] for r in vectors.select(F.size("x")).distinct().limit(2).collect()]
    if len(widths) > 1:
        raise ValueError(f"vectors have different lengths, such as {widths[0]} and {widths[1]}")
    width = widths[0] if widths else 0
    whole = scatter(vectors, width)
    n, sums = int(whole[0, 0]), [int(s) for s in whole[0, 1:]]
    # n squared times the covariance matrix.
    matrix = n * whole[1:, 1:] - np.outer(whole[0, 1:], whole[0, 1:])
    if not width or not matrix.any():
        return Whitening(n, sums, [], np.zeros((0, width)), 0.0)
    polynomial = characteristic_polynomial(vectors.sparkSession, matrix)
    rank = width - next(k for k, a in enumerate(polynomial) if a)
    variances, found = [], []
    for k in range(1, min(components, rank) + 1):
        variances.append(root(polynomial, k))
        found.append(component(matrix, variances[-1], found))
    return Whitening(n, sums, [value / (n * n << shift) for value, shift in variances],
                     np.array([[int(a) / (1 << UNIT_BITS) for a in v] for v in found]),
                     int(matrix.trace()) / (n * n))


def _whitened(x: pd.Series, model: Whitening) -> pd.DataFrame:
    """``deviation`` and ``whitened`` of arrays of integers, none of them NULL."""
    if not len(x):
        return pd.DataFrame({"deviation": pd.Series(dtype="Int64"), "whitened": pd.Series(dtype=object)})
    rows = np.stack(x.to_numpy())
    wide = int(np.abs(rows).max(initial=0)) * model.n + max(map(abs, model.sums), default=0)
    exact = wide < 1 << 31 and wide ** 2 * rows.shape[1] < 1 << 63
    off = rows.astype(np.int64 if exact else object) * model.n - np.array(model.sums, np.int64 if exact else object)
    squares = (off * off).sum(axis=1).tolist()
    scores = (off / model.n).astype(float) @ model.components.T / np.sqrt(model.variances)
    return pd.DataFrame({"deviation": pd.array([s if s < 1 << 63 else None for s in squares], dtype="Int64"),
                         "whitened": list(scores)})


def whiten(docs: DataFrame, model: Whitening, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``whitened`` (the vector's place along each component, in standard
    deviations) and ``deviation`` (n squared times its squared distance from the
    mean, exact; NULL beyond 64 bits).

    Rows whose vector is NULL or has an entry that is NULL or not finite are
    left out.  Equal rows stay, each with its values.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield _whitened(x, model)

    rows = packed(docs, x=integers(F.col(vector), scale)).filter("x IS NOT NULL")
    return unpacked(rows.withColumn("found", place("x")).withColumns(
        {"deviation": F.col("found.deviation"), "whitened": F.col("found.whitened")}), "deviation", "whitened")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance matrix of the whitened rows of ``x`` is from the
    identity: its largest absolute difference."""
    size = len(model.variances)
    if not size:
        return 0.0
    placed = whiten(vectors, model, "x", 1)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = placed.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
