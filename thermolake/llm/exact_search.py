"""Exact search for the vectors with the highest inner products.

Every query is scored against every candidate, but no score is stored. The
candidates lie in tiles, and the queries visit all tiles. In each round, every
tile counts a query's scores in a histogram; the sums of the histograms show
which bin holds the query's k-th highest score, and the next round divides that
bin further, until a bin is one score. Then each tile returns what lies above
the k-th score, and the ties at it.

A tile sends only what can matter: its highest bins until they hold as many
scores as are still sought, and as many ties, those with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table, written
from thermolake.llm.vectors import matrix, whole_vectors

SCALE = 256
BEST = 5
QUERY_STEP = 50

_BIN_BITS = 10
_TILE_VALUES = 1 << 24
_SCORES_AT_ONCE = 1 << 21
_RESULT = "query_id long, rank int, vec_id long, score long"

Scored = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The tile, whether the rows are queries, and the rows, cut where either changes."""
    for batch in batches:
        if batch.num_rows:
            kind = batch.column("tile").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for begin, end in zip(edges, edges[1:]):
                yield int(kind[begin]) >> 1, bool(kind[begin] & 1), batch.slice(begin, end - begin)


def _score_tiles(batches: Iterator[pa.RecordBatch], size: int, exact_floats: bool, use: Scored) -> Iterator[pa.RecordBatch]:
    """``use`` for blocks of queries (their ids, bounds and numbers sought)
    with the tile's candidate ids and all scores. Rows come tile by tile, the
    candidates first and by id. A query's own score is the lowest number."""
    kind = np.float64 if exact_floats else np.int64
    tile, waiting, ids, own = -1, [], np.zeros(0, np.int64), np.zeros((0, size), kind)
    for at, asks, rows in _runs(batches):
        if at != tile:
            tile, waiting, ids, own = at, [], np.zeros(0, np.int64), np.zeros((0, size), kind)
        values = matrix(rows.column("x"), size).astype(kind)
        numbers = rows.column("vec_id").to_numpy()
        if not asks:
            waiting.append((numbers, values))
            continue
        if waiting:
            ids, own = (np.concatenate(part) for part in zip(*waiting))
            waiting = []
        if not len(ids):
            continue
        low, sought = rows.column("low").to_numpy(), rows.column("sought").to_numpy()
        step = max(1, min(1024, _SCORES_AT_ONCE // len(ids)))
        for begin in range(0, len(numbers), step):
            part = slice(begin, begin + step)
            scores = (values[part] @ own.T).astype(np.int64)
            place = np.minimum(np.searchsorted(ids, numbers[part]), len(ids) - 1)
            self_rows = np.flatnonzero(ids[place] == numbers[part])
            scores[self_rows, place[self_rows]] = np.iinfo(np.int64).min
            yield use(numbers[part], low[part], sought[part], ids, scores)


def _histograms(shift: int, bins: int) -> Scored:
    """Counts of the scores from ``low`` on, in bins of 2^shift; of each query
    the highest bins that hold the sought number together."""

    def count(queries: np.ndarray, low: np.ndarray, sought: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        inside = scores >= low[:, None]
        bin_of = np.where(inside, scores - np.where(inside, low[:, None], scores), -1) >> shift
        row, column = np.nonzero((bin_of >= 0) & (bin_of < bins))
        counts = np.bincount(row * bins + bin_of[row, column], minlength=len(queries) * bins).reshape(-1, bins)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        row, column = np.nonzero((counts > 0) & (above < sought[:, None]))
        columns = [pa.array(queries[row]), pa.array(column.astype(np.int64)), pa.array(counts[row, column].astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "bin", "n"])

    return count


def _winners(queries: np.ndarray, low: np.ndarray, sought: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """All scores above ``low``, and the sought number of those equal to it."""
    tied = scores == low[:, None]
    tied &= np.cumsum(tied, axis=1) <= sought[:, None]
    row, column = np.nonzero((scores > low[:, None]) | tied)
    columns = [pa.array(queries[row]), pa.array(ids[column]), pa.array(scores[row, column])]
    return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def highest_products(vectors: DataFrame, queries: DataFrame, best: int = BEST, scale: int = SCALE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score for the ``best`` vectors of
    each query: those with the highest inner products of their components,
    scaled and rounded down to whole numbers. Ties go to the smaller vec_id.

    ``queries`` has the column vec_id; each of its ids that ``vectors`` has is
    a query, and is no candidate for itself. A query with fewer candidates
    gets them all. Vectors that ``whole_vectors`` leaves out and rows without
    vec_id take no part; rows that share a vec_id count as one, the one with
    the smallest components. Other columns are ignored."""
    spark = vectors.sparkSession
    rows, size = whole_vectors(vectors.where("vec_id IS NOT NULL"), scale)
    rows = written(rows.groupBy("vec_id").agg(F.min("x").alias("x")), "search-vectors")
    square = F.aggregate("x", F.lit(0).cast("long"), lambda s, c: s + c * c)
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], _RESULT)
    tiles = max(round(n**0.5 / 8), -(-n * size // _TILE_VALUES), 1)
    lowest = -int(longest) - 1
    exact_floats = longest < 1 << 53

    places = rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
    candidates = places.select("tile", F.lit(False).alias("asks"), "vec_id", "x", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("sought"))
    asked = rows.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = written(asked.select("vec_id", "x", F.lit(lowest).cast("long").alias("low"), F.lit(best).cast("long").alias("sought")), "search-queries")

    def over_tiles(use: Scored, schema: str) -> DataFrame:
        visits = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"), F.lit(True).alias("asks"), "vec_id", "x", "low", "sought")
        together = candidates.union(visits).repartition(tiles, "tile").sortWithinPartitions("tile", "asks", "vec_id")
        return together.mapInArrow(lambda batches: _score_tiles(batches, size, exact_floats, use), schema)

    shift = (-2 * lowest).bit_length()
    while shift > 0:
        bits = min(_BIN_BITS, shift)
        shift -= bits
        counts = over_tiles(_histograms(shift, 1 << bits), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        downward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        counts = counts.withColumn("above", F.sum("n").over(downward) - F.col("n")).withColumnRenamed("query_id", "vec_id")
        found = asked.join(counts, "vec_id").where("above < sought AND above + n >= sought")
        found = found.select("vec_id", (F.col("low") + F.col("bin") * (1 << shift)).alias("new_low"), (F.col("sought") - F.col("above")).alias("left"))
        narrowed = asked.join(found, "vec_id", "left")
        asked = written(narrowed.select("vec_id", "x", F.coalesce("new_low", "low").alias("low"), F.coalesce("left", "sought").alias("sought")), "search-bounds")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    winners = over_tiles(_winners, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return winners.where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches among all stored embeddings for every fiftieth vec_id."""
    vectors = stored_table(spark, folder, "embeddings")
    return highest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
