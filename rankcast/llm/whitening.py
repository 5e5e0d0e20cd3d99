"""Whitened embeddings, each distinct vector fitted and projected once.

Equal vectors are grouped first. The covariance is a centred matrix product of
the distinct vectors, each weighted by its number of copies or by one, summed
over the cluster row by row; only that matrix, whose size is the square of the
dimension, reaches the driver, which finds its eigenvectors. The projections
then go back to all rows that share a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.tables import written

STEPS = 256
MOST = float(1 << 31)


@dataclass
class Moments:
    """Sum of weights, weighted sums of the dimensions, and covariance of vectors of one length."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def steps(vector: Column) -> Column:
    """A vector in whole steps of 1/256, rounded down; entries beyond 2**31 steps count as that."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(F.least(F.greatest(c * STEPS, F.lit(-MOST)), F.lit(MOST))))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    widths = batch.column("width").to_numpy()
    for width in np.unique(widths).tolist():
        yield width, batch.filter(pa.array(widths == width))


def summed_rows(vectors: DataFrame, column: str, centres: dict[int, np.ndarray] | None) -> dict[int, np.ndarray]:
    """For each length, the weighted sums of the vectors, or of the products of their entries less the ``centres``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, part in by_width(batch):
                points, weight = matrix(part.column(column)), part.column("weight").to_numpy()
                if centres is None:
                    total = np.append(weight @ points, weight.sum())[None, :]
                else:
                    points = points - centres[width]
                    total = (points * weight[:, None]).T @ points
                totals[width] = totals.get(width, 0) + total
        for width, total in totals.items():
            kind = pa.int64() if total.dtype.kind == "i" else pa.float64()
            cells = pa.array(total.ravel(), kind)
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, width)), pa.array(rows), pa.array(columns), cells], ["width", "i", "j", "total"])

    number = "long" if centres is None and vectors.schema[column].dataType.elementType.simpleString() == "bigint" else "double"
    cells = vectors.select("width", column, "weight").mapInArrow(partial, f"width long, i long, j long, total {number}")
    # As many rows as the square of the dimension.
    found = cells.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).toArrow().to_pandas().sort_values(["width", "i", "j"])
    return {int(width): part["total"].to_numpy().reshape(part["i"].max() + 1, -1) for width, part in found.groupby("width")}


def moments(vectors: DataFrame, column: str) -> dict[int, Moments]:
    """Weighted moments of ``column`` for each ``width``, centred before multiplying."""
    sums = {width: total[0] for width, total in summed_rows(vectors, column, None).items()}
    products = summed_rows(vectors, column, {width: s[:-1] / s[-1] for width, s in sums.items()})
    return {width: Moments(int(s[-1]), s[:-1], products[width] / s[-1]) for width, s in sums.items()}


def projection(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors over the root of their eigenvalues, and the share of variance of each, the largest first.

    Directions without variance have none.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = (values > values[0] * len(values) * np.finfo(float).eps)[:components]
    return vectors[:, :components][:, kept] / np.sqrt(values[:components][kept]), values[:components][kept] / np.trace(covariance)


def deviations(points: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Exact sums of squares of n x - S."""
    most = n * float(np.abs(points).max(initial=0)) + float(np.abs(sums).max(initial=0))
    if most**2 * points.shape[1] >= 2**62:
        points, sums = points.astype(object), sums.astype(object)
    return [Decimal(int(d)) for d in ((n * points - sums) ** 2).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = 4, count_copies: bool = False) -> DataFrame:
    """The first principal components of every vector, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; entries are read in steps of
    1/256. The fit takes each distinct vector once, or as often as it occurs
    with ``count_copies``. Vectors that are null or hold null or non-finite
    numbers have no rows; repeated rows, and rows with a null id, are returned
    like others. Vectors of different lengths are fitted apart. Directions
    without variance are left out, so equal vectors alone give no rows.
    Returns one row for each vector and component: vec_id, component (from 1),
    n (weights in the fit), deviation (exact sum of squares of n x - S, with S
    the sums of the fit), whitened, explained (the component's share of all
    variance) and identity_error (largest difference between the covariance of
    the whitened fit and the identity).
    """
    usable = "embedding is not null and size(embedding) > 0 and not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('inf'))"
    rows = vectors.where(usable).select("vec_id", steps(F.col("embedding")).alias("x"))
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1)
    distinct = written(distinct.select("x", weight.cast("long").alias("weight"), F.size("x").cast("long").alias("width")), "distinct-vectors")
    fits = moments(distinct, "x")
    axes = {width: projection(fit.covariance, components) for width, fit in fits.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part in by_width(batch):
                fit, points = fits[width], matrix(part.column("x"))
                values = (points - fit.sums / fit.n) @ axes[width][0]
                offsets = pa.array(np.arange(len(points) + 1) * values.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
                deviation = pa.array(deviations(points, fit.n, fit.sums), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([part.column("x"), part.column("weight"), part.column("width"), deviation, whitened], ["x", "weight", "width", "deviation", "whitened"])

    schema = "x array<long>, weight long, width long, deviation decimal(38,0), whitened array<double>"
    whitened = written(distinct.mapInArrow(project, schema), "whitened-vectors")
    measured = moments(whitened.where("size(whitened) > 0"), "whitened")
    facts = [
        (width, i, fits[width].n, float(share), float(np.abs(m.covariance - np.eye(len(m.sums))).max()))
        for width, m in measured.items()
        for i, share in enumerate(axes[width][1])
    ]
    facts = vectors.sparkSession.createDataFrame(facts, "width long, place int, n long, explained double, identity_error double")
    out = rows.join(whitened.drop("weight"), "x").select("vec_id", "width", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return out.join(facts, ["width", "place"]).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", "explained", "identity_error"
    )
