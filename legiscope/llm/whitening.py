"""Whitening of embeddings fitted on distinct vectors with their counts.

Vectors are laid on a grid of whole numbers.  Many rows then hold the same
vector, so each distinct one is kept once with its number of rows.  Mean and
covariance are sums over distinct vectors weighted by that number, every
distinct vector is whitened once, and rows get their result by a join.

Sums are kept in whole numbers and centred on the whole number nearest the
mean, so large offsets cost no precision and the result does not depend on how
the table is split.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.llm.tables import written

# Components beyond this many steps of the grid are not exact as whole numbers.
FARTHEST = 2.0 ** 50
# Directions with less than this share of all variance are rounding noise.
LEAST_SHARE = 1e-13


class Fit(NamedTuple):
    """Mean and principal directions of a weighted list of whole-number vectors."""
    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        nearest, rest = self._nearest()
        return (x - nearest).astype(np.float64) - np.array([r / self.n for r in rest])

    def _nearest(self) -> tuple[np.ndarray, list[int]]:
        nearest = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return np.array(nearest, np.int64), [s - self.n * m for s, m in zip(self.sums, nearest)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Components of unit variance; not a number where the fit list has no variance."""
        seen = self.variances > LEAST_SHARE * self.total
        return self.centred(x) @ self.directions / np.where(seen, np.sqrt(np.where(seen, self.variances, 1)), np.nan)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over all dimensions of ``(n * x - sum) ** 2``, exactly."""
        nearest, rest = self._nearest()
        steps = x - nearest
        largest = int(np.abs(steps).max(initial=0))
        if largest * max(largest, *map(abs, rest), 1) * len(rest) >= 2 ** 62:
            steps = steps.astype(object)
        squares = (steps * steps).sum(axis=1)
        mixed = (steps * np.array(rest, steps.dtype)).sum(axis=1)
        constant = sum(r * r for r in rest)
        return [self.n ** 2 * int(s) - 2 * self.n * int(m) + constant for s, m in zip(squares, mixed)]


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``vec_id``, ``x`` (whole numbers) and ``key``, a digest that is equal for equal ``x``."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.transform(
        F.col(vector_col).cast("array<double>"), lambda c: c * scale).alias("c"))
    # True for finite numbers within reach only: not for null, NaN or infinity.
    fits = F.forall("c", lambda c: F.coalesce(F.abs(c) < FARTHEST, F.lit(False)))
    rows = rows.where(F.col("c").isNotNull() & fits).select(
        "vec_id", F.transform("c", lambda c: F.floor(c) + F.lit(offset).cast("long")).alias("x"))
    return rows.withColumn("key", F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ","), 256)))


def _matrix(arrays: pd.Series, width: int, fill: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up."""
    if all(len(a) == width for a in arrays):
        return np.array(arrays.to_list(), np.int64).reshape(len(arrays), width)
    return np.array([[*a, *[fill] * (width - len(a))] for a in arrays], np.int64).reshape(len(arrays), width)


def _summed_products(distinct: DataFrame, width: int, values) -> np.ndarray:
    """Sum over all rows of ``count`` times the outer product of ``values(x)`` with itself."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            y = values(batch["x"])
            total += (y * batch["count"].to_numpy(np.float64)[:, None]).T @ y
        yield pd.DataFrame({"i": np.arange(width), "products": pd.Series(list(total), dtype=object)})

    cells = distinct.select("x", "count").mapInPandas(products, "i int, products array<double>")
    cells = cells.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("s"))
    out = np.zeros((width, width))
    found = cells.toPandas()
    out[found["i"], found["j"]] = found["s"]
    return out


def fit(distinct: DataFrame, components: int, fill: int = 0) -> Fit | None:
    """Fit on distinct vectors ``x`` with their ``count``; None for an empty table.

    The driver receives one sum per dimension and one per pair of dimensions.
    """
    size = distinct.agg(F.sum("count").alias("n"), F.max(F.size("x")).alias("width")).first()
    if not size.n:
        return None
    n, width = int(size.n), size.width
    sums = [fill * n] * width
    for row in distinct.select("count", F.posexplode("x").alias("i", "value")).groupBy("i").agg(
            F.sum(F.col("count") * (F.col("value") - fill).cast("decimal(20,0)")).alias("s")).collect():
        sums[row.i] += int(row.s)
    start = Fit(n, sums, np.empty(0), np.empty(0), 0.0)
    nearest, rest = start._nearest()
    products = _summed_products(distinct, width, lambda x: (_matrix(x, width, fill) - nearest).astype(np.float64))
    rest = np.array([r / n for r in rest])
    covariance = products / n - np.outer(rest, rest)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])]) if width else 1
    return start._replace(directions=directions * signs, variances=variances, total=float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 32, repeats: bool = True, scale: int = 64, offset: int = 0,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every row's components of unit variance: ``vec_id``, ``component`` from 1, ``whitened`` and figures of the fit.

    Components are numbered by falling variance and carry ``explained``, their
    share of all variance.  ``n`` is the length of the fit list, ``deviation``
    (decimal) the exact sum of ``(n * x - sum) ** 2`` with ``x`` the vector in
    steps of ``1 / scale`` plus ``offset``, and ``identity_error`` the largest
    difference between the covariance of all results and the identity.

    With ``repeats`` each distinct vector weighs as much as it has rows,
    otherwise one.  Vectors that are missing, hold missing or non-finite
    numbers or ones beyond 2**50 steps are left out.  Shorter vectors count as
    filled up with zeros.  Rows without an id and repeated rows stay.  A
    direction without any variance has a null ``whitened`` and is left out of
    ``identity_error``.
    """
    rows = on_grid(vectors, id_col, vector_col, scale, offset)
    counted = rows.groupBy("key", "x").agg(F.count("*").alias("count"))
    distinct = written(counted if repeats else counted.withColumn("count", F.lit(1).cast("long")), "distinct_vectors")
    found = fit(distinct, components, offset)
    schema = (f"vec_id {dict(rows.dtypes)['vec_id']}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, kept = len(found.sums), len(found.variances)
    seen = int((found.variances > LEAST_SHARE * found.total).sum())

    def whitened(batches):
        for batch in batches:
            x = _matrix(batch["x"], width, offset)
            yield pd.DataFrame({"key": batch["key"], "values": pd.Series(list(found.whiten(x)), dtype=object),
                                "deviation": [str(d) for d in found.deviations(x)]})

    results = distinct.select("key", "x").mapInPandas(whitened, "key binary, values array<double>, deviation string")
    covariance = _summed_products(distinct, seen, lambda x: found.whiten(_matrix(x, width, offset))[:, :seen]) / found.n
    error = float(np.abs(covariance - np.eye(seen)).max(initial=0))
    shares = F.array(*[F.lit(float(max(v, 0) / found.total) if found.total > 0 else 0.0) for v in found.variances])
    each = rows.select("vec_id", "key").join(results, "key").select(
        "vec_id", "deviation", F.posexplode("values").alias("at", "value"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")) if kept else \
        vectors.sparkSession.createDataFrame([], schema)
