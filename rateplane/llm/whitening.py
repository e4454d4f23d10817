"""Whitening of embeddings, with covariances from exact squares.

Entries become whole numbers, so sums carry no rounding error. Covariances are never summed as products of two
dimensions. Squares are enough: the variance of a sum of two dimensions is that of each plus twice their covariance.
A first pass finds the means. A second one sums, for every dimension and every pair of them, the squares of the centred
values. The differences of these variances fill the covariance matrix, whose eigenvectors are found on Spark's driver: its
size depends on the length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.tables import read_table

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000

#: Entries beyond this are as unusable as infinite ones: their squares would not add up exactly.
LARGEST = 2.0**40

#: Vectors handled at once.
STRIP = 4096


def is_usable(vector: Column | str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers within ``LARGEST``."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def whole_numbers(entries: np.ndarray) -> np.ndarray:
    return np.floor(entries.astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def exact(values: np.ndarray, rows: int = 1) -> np.ndarray:
    """The values as Python's unbounded integers if sums of ``rows`` squares of them might not fit 64 bits."""
    largest = max(abs(int(values.max())), abs(int(values.min()))) if values.size else 0
    return values if largest * largest * rows < 2**63 else values.astype(object)


def summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], size: int | None) -> dict[int, tuple[int, list[int]]]:
    """For each length of the usable vectors (or ``size`` alone): their number, and the sums that ``sums`` makes of blocks of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths) if size is None else [size]:
                alike = batch["vector"].filter(pa.array(lengths == length))
                x = whole_numbers(alike.flatten().to_numpy(zero_copy_only=False)).reshape(-1, length)
                for start in range(0, len(x), STRIP):
                    part = x[start : start + STRIP]
                    found = np.array([len(part), *sums(part)], dtype=object)
                    totals[length] = totals[length] + found if length in totals else found
        for length, found in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(found), pa.int32()), pa.array(range(len(found)), pa.int32()), pa.array([Decimal(int(v)) for v in found], pa.decimal128(38))],
                names=["length", "place", "total"],
            )

    parts = vectors.mapInArrow(add, "length int, place int, total decimal(38,0)")
    out: dict[int, dict[int, int]] = {}
    # One row for each pair of dimensions at most, whatever the number of vectors.
    for length, place, total in parts.groupBy("length", "place").agg(F.sum("total")).collect():
        out.setdefault(length, {})[place] = int(total)
    return {length: (found[0], [found[i] for i in range(1, len(found))]) for length, found in out.items()}


def squares_of_sums(pivot: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of the squares of centred values: each dimension's, then those of each pair's sum, in the order of ``np.triu_indices``."""

    def sums(x: np.ndarray) -> np.ndarray:
        w = exact(2 * (x - pivot), len(x)) // 2
        pairs = [((w[:, i : i + 1] + w[:, i + 1 :]) ** 2).sum(axis=0) for i in range(w.shape[1])]
        return np.concatenate([(w**2).sum(axis=0), *pairs])

    return sums


def covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, from sums of centred values and of the squares of them and of their pairs' sums.

    Values are centred on a whole number next to the mean; ``rest`` is what they still sum up to. All is exact until the
    last division.
    """
    d = len(rest)
    spread = [n * squares[i] - rest[i] ** 2 for i in range(d)]  # variances times n * n
    out = np.zeros((d, d))
    for (i, j), square in zip(zip(*np.triu_indices(d, 1), strict=True), squares[d:], strict=True):
        both = n * square - (rest[i] + rest[j]) ** 2
        out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n * n)
    out[range(d), range(d)] = [s / (n * n) for s in spread]
    return out


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened; components come by falling variance."""

    n: int  #: vectors it was fitted to
    sums: list[int]  #: of their entries, by dimension
    axes: np.ndarray  #: a unit eigenvector for each component, as rows
    variances: np.ndarray  #: along the components
    explained: np.ndarray  #: the components' shares of the whole variance
    identity_error: float  #: largest entry of the whitened covariance matrix minus the identity

    def transform(self, vectors: DataFrame, vector: str = "embedding") -> DataFrame:
        """Adds ``whitened`` (array of double, an entry for each component) and ``deviation`` to the usable vectors.

        ``deviation`` is the exact squared distance from the mean, times n * n. Both replace input columns of these names.
        Vectors of another length, or unusable ones, go.
        """
        n, d = self.n, len(self.sums)
        pivot = np.array([s // n for s in self.sums], dtype=np.int64) if n else np.zeros(d, dtype=np.int64)
        rest = np.array([s - n * int(p) for s, p in zip(self.sums, pivot, strict=True)], dtype=np.int64)
        axes = (self.axes / np.sqrt(self.variances)[:, None]).T

        @F.pandas_udf("whitened array<double>, deviation decimal(38,0)")
        def whiten(found: pd.Series) -> pd.DataFrame:
            w = whole_numbers(np.stack(found.to_numpy())) - pivot if len(found) else np.zeros((0, d), dtype=np.int64)
            # A bound on n * w - rest, squared and summed over the dimensions, decides whether 64 bits hold it.
            fits = (n * (int(np.abs(w).max(initial=0)) + 1)) ** 2 * d < 2**63
            apart = n * (w if fits else w.astype(object)) - rest
            return pd.DataFrame({"whitened": list((w - rest / max(n, 1)) @ axes), "deviation": [Decimal(int(v)) for v in (apart**2).sum(axis=1)]})

        # Without the condition in the call itself, Spark might run it before the filter.
        fits = is_usable(vector) & (F.size(vector) == d)
        made = whiten(F.when(fits, F.col(vector)).otherwise(F.array_repeat(F.lit(0.0), d)))
        kept = [c for c in vectors.columns if c not in ("whitened", "deviation")]
        return vectors.filter(fits).withColumn("_made", made).select(*kept, "_made.whitened", "_made.deviation")


def fit_whitening(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening | None:
    """Fits a whitening to all usable vectors; None if there are none.

    Should lengths differ, the most frequent one counts (the greater, if two are). Repeated rows count each time. Components
    without variance, as in tables of fewer vectors than dimensions, are left out.
    """
    usable = vectors.filter(is_usable(vector)).select(F.col(vector).cast("array<double>").alias("vector"))
    found = summed(usable, lambda x: exact(x, len(x)).sum(axis=0), None)
    if not found:
        return None
    n, d = max((n, length) for length, (n, _) in found.items())
    sums = found[d][1]
    pivot = np.array([s // n for s in sums], dtype=np.int64)
    _, squares = summed(usable, squares_of_sums(pivot), d)[d]
    covariance = covariances(n, [s - n * int(p) for s, p in zip(sums, pivot, strict=True)], squares)
    values, columns = np.linalg.eigh(covariance)
    order = [i for i in range(d - 1, -1, -1) if values[i] > 1e-12 * max(values[-1], 0.0)][:components]
    axes, variances = columns[:, order].T, values[order]
    scaled = axes / np.sqrt(variances)[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(order))).max(initial=0.0))
    return Whitening(n, sums, axes, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), error)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row for each usable embedding and component: its whitened value beside figures on the fit.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors)
    if fit is None or not len(fit.axes):
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(share)) for share in fit.explained])
    rows = fit.transform(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
