"""Whitening of embedding vectors by their leading principal components.

Every task builds the spectrum of its share of the distinct vectors row by row
(``spectrum.py``). The spectra are merged a few at a time until one is left.
Its eigenvectors are nearly those of the covariance matrix; a last pass over
the vectors projects their covariance onto them, and the eigenvectors of this
small matrix turn them into the exact ones (a Rayleigh-Ritz step over the whole
space).

Means are subtracted before anything is multiplied, from whole numbers, so a
large common offset costs no digits. The driver sees sums and matrices whose
size depends on the number of components only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.spectrum import Spectrum
from thermolake.llm.tables import stored_table, written
from thermolake.llm.vectors import matrix, whole_vectors

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
TASK_ROWS = 8192
MERGED_AT_ONCE = 16

_SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Centre:
    """The mean of n whole-number vectors with the sums ``total``."""

    n: int
    total: tuple[int, ...]

    def away(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean."""
        whole, rest = self._parts()
        return (x - whole) - rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum over (n * x - total)^2 of each row; null beyond a long."""
        whole, rest = self._parts()
        near = (self.away(x) ** 2).sum(axis=1) * float(self.n) ** 2
        fits = near < 2.0**62
        exact = self.n * (x[fits] - whole) - rest
        values = np.zeros(len(x), np.int64)
        values[fits] = (exact * exact).sum(axis=1)
        return pa.array(values, mask=~fits)

    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        whole, rest = zip(*(divmod(t, self.n) for t in self.total))
        return np.array(whole, np.int64), np.array(rest, np.int64)


def _spectrum_row(part: int, s: Spectrum) -> pa.RecordBatch:
    values = [part, s.n, s.mean.tolist(), s.values.tolist(), s.vectors.ravel().tolist()]
    types = [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 3]
    names = ["part", "n", "mean", "eigenvalues", "eigenvectors"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)


def combined_spectrum(distinct: DataFrame, size: int, n: int, task_rows: int = TASK_ROWS) -> Spectrum:
    """The spectrum of the ``n`` rows of ``distinct`` (column x)."""
    parts = -(-n // task_rows)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            for row in matrix(batch.column("x"), size).astype(float):
                found.add_row(row)
        if found.n:
            yield _spectrum_row(TaskContext.get().partitionId(), found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = None, Spectrum.empty(size)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["group"] != part and found.n:
                yield _spectrum_row(part, found)
                found = Spectrum.empty(size)
            part = row["group"]
            vectors = np.array(row["eigenvectors"]).reshape(size, size)
            one = Spectrum(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]), vectors)
            if found.n:
                found.add(one)
            else:
                found = one
        if found.n:
            yield _spectrum_row(part, found)

    spectra = written(distinct.select("x").repartition(parts).mapInArrow(build, _SPECTRUM), "spectra")
    while parts > 1:
        parts = -(-parts // MERGED_AT_ONCE)
        grouped = spectra.withColumn("group", F.floor(F.col("part") / MERGED_AT_ONCE))
        spectra = written(grouped.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(merge, _SPECTRUM), "merged-spectra")
    row = spectra.first()
    vectors = np.array(row["eigenvectors"]).reshape(size, size)
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]), vectors)


def _second_moments(distinct: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the outer products of the projected rows, added up in Spark."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = project(matrix(batch.column("x"), size))
            total += rows.T @ rows
        places = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "value"])

    sums = distinct.select("x").mapInArrow(outer, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(width * width)
    for place, value in sums.collect():
        found[place] = value
    return found.reshape(width, width)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET, task_rows: int = TASK_ROWS) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) and each of the leading
    ``components``, numbered from 1: ``whitened``, the row's centred projection
    in units of that component's standard deviation.

    Entries become whole numbers, floor(scale * entry) + offset, and each
    distinct vector counts once in the mean and the covariance, so copies do
    not bend the components. Further columns: n (the number of distinct
    vectors), deviation (the sum of the squares of n * entry minus the column's
    total, exact; null if it does not fit a long), explained (the component's
    share of all variance) and identity_error (the largest distance of the
    whitened vectors' covariance from the identity, the same in all rows).

    Vectors that ``whole_vectors`` leaves out have no row. Directions without
    variance are no components: there are none for a single distinct vector.
    Repeated rows and rows without vec_id are whitened like all others. Other
    columns are ignored."""
    spark = vectors.sparkSession
    rows, size = whole_vectors(vectors, scale, offset)
    rows = written(rows, "whole-vectors")
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
    sums = sorted(sums.collect())
    if not sums or sums[0]["n"] < 2:
        return spark.createDataFrame([], _RESULT)
    n = sums[0]["n"]
    centre = Centre(n, tuple(int(s["total"]) for s in sums))

    basis = combined_spectrum(distinct, size, n, task_rows).vectors
    values, turn = np.linalg.eigh(_second_moments(distinct, size, lambda x: centre.away(x) @ basis, size) / n)
    trace = float(values.sum())
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > size * np.finfo(float).eps * trace]
    if not len(order):
        return spark.createDataFrame([], _RESULT)
    weights = basis @ turn[:, order] / np.sqrt(values[order])
    explained = values[order] / trace
    covariance = _second_moments(distinct, size, lambda x: centre.away(x) @ weights, len(order)) / n
    error = float(np.abs(covariance - np.eye(len(order))).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix(batch.column("x"), size), len(order)
            each = np.repeat(np.arange(len(x)), k)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": centre.deviations(x).take(pa.array(each)),
                "whitened": pa.array((centre.away(x) @ weights).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(whiten, _RESULT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of all stored embeddings."""
    return whitened_vectors(stored_table(spark, folder, "embeddings"))
