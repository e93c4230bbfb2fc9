"""Whitening of embeddings: project centred vectors on their principal directions, each to unit variance.

Every task reduces its centred rows to one triangular factor by blockwise QR; the factors are stacked and
reduced again until one is left. No covariance matrix is formed, so small variances keep their digits. The
last factor has as many rows as vectors have dimensions, and its singular values and vectors are found
through the bidiagonal form (see `bidiagonal`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import checkpointed
from remitlake.llm.bidiagonal import principal

BLOCK = 4096
LARGEST = 2.0 ** 40  # entries beyond this size count as this size
FACTORS = 64  # tasks that reduce the triangular factors of all others


def _whole_rows(vectors: pa.Array, length: int, scale: float, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of the given length, and their entries as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == length)
    flat = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64())
    entries = flat.to_numpy(zero_copy_only=False).reshape(len(rows), length)
    usable = np.isfinite(entries).all(axis=1)
    whole = np.floor(scale * np.clip(entries[usable], -LARGEST, LARGEST)).astype(np.int64) + offset
    return rows[usable], whole


def _totals(scale: float, offset: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length in pc.unique(pc.list_value_length(batch["vector"])).to_pylist():
                if length:
                    _, whole = _whole_rows(batch["vector"], length, scale, offset)
                    n, total = sums.get(length, (0, np.zeros(length, np.int64)))
                    sums[length] = n + len(whole), total + whole.sum(axis=0)
        for length, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"length": [length] * length, "position": range(length),
                                              "n": [n] * length, "total": total.tolist()})
    return add_up


def _reduced(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def _factor(length: int, read):
    """Reduce all rows that `read` takes from the batches of one task to one triangular factor."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, waiting = np.zeros((0, length)), []
        for batch in batches:
            waiting.append(read(batch))
            if sum(map(len, waiting)) >= BLOCK:
                factor, waiting = _reduced(np.vstack([factor, *waiting])), []
        factor = _reduced(np.vstack([factor, *waiting]))
        if len(factor):
            yield pa.RecordBatch.from_pydict({"cells": factor.tolist()})
    return reduce


def _projector(length: int, scale: float, offset: int, n: int, totals: np.ndarray, directions: np.ndarray):
    """Squared deviation from the mean, and coordinates along the directions, of every usable vector."""
    def square_sums(deviations: np.ndarray) -> list[int | None]:
        if float(np.abs(deviations).max(initial=0)) ** 2 * length < 2.0 ** 62:
            return (deviations ** 2).sum(axis=1).tolist()
        exact = (sum(x * x for x in row) for row in deviations.tolist())
        return [x if x < 2 ** 63 else None for x in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = _whole_rows(batch["vector"], length, scale, offset)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(rows)), "deviation": pa.array(square_sums(n * whole - totals), pa.int64()),
                "whitened": ((whole - totals / n) @ directions).tolist()})
    return project


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 8, scale: float = 1.0,
           offset: int = 0) -> DataFrame:
    """Coordinates of every vector along the leading principal directions, in units of standard deviation.

    Entries are first made whole numbers, floor(scale * c) + offset. Returns for each vector and component
    (from 1, by falling variance) `id`, `component`, `n` (vectors taken part), `deviation` (sum of squares of
    n times the vector minus the sum of all; exact, NULL beyond a long), `whitened`, `explained` (share of the
    total variance) and `identity_error`, the largest difference of the result's covariance from the identity.

    Vectors that are null, empty or hold a null, infinite or NaN entry are left out, and so are those of any
    other length than the most common one. Repeated rows each count and are each returned, as are rows with
    a null id. Directions without variance aren't components: copies of a single vector give no rows.
    """
    spark = df.sparkSession
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = vectors.schema["id"].dataType.simpleString()
    sums = (vectors.select("vector").mapInArrow(_totals(scale, offset), "length long, position long, n long, total long")
            .groupBy("length", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("position", "total"))).alias("t")))
    common = sums.where("n > 0").orderBy(F.desc("n"), F.desc("length")).first()
    empty = spark.createDataFrame([], f"id {id_type}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    if common is None:
        return empty
    length, n, totals = common.length, common.n, np.array([t.total for t in common.t], np.int64)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _whole_rows(batch["vector"], length, scale, offset)[1] - totals / n

    def stacked(batch: pa.RecordBatch) -> np.ndarray:
        return pc.list_flatten(batch["cells"]).to_numpy().reshape(-1, length)

    factors = vectors.select("vector").mapInArrow(_factor(length, centred), "cells array<double>")
    for tasks in (FACTORS, 1):
        factors = factors.repartition(tasks).mapInArrow(_factor(length, stacked), "cells array<double>")
    last = np.zeros((length, length))
    for i, row in enumerate(factors.collect()):  # at most `length` rows
        last[i] = row.cells
    values, directions = principal(last, components)
    if not directions.shape[1]:
        return empty
    variances = values / n
    scaled = directions / np.sqrt(variances[:directions.shape[1]])
    projected = checkpointed(vectors.mapInArrow(_projector(length, scale, offset, n, totals, scaled),
                                                f"id {id_type}, deviation long, whitened array<double>"))
    kept = range(scaled.shape[1])
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    covariance = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    shares = F.array(*[F.lit(float(v / variances.sum())) for v in variances[:scaled.shape[1]]])
    return (projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
