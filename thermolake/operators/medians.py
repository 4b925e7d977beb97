"""Exact medians of grouped values, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 256


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, bucket: int = BUCKET) -> DataFrame:
    """The keys with ``n``, the number of rows, and ``median`` (double): the
    middle value, or the mean of the two middle ones.

    Equal values are counted before any shuffle. Then the values' buckets, each
    ``bucket`` wide, show which of them hold the middle, and only these are
    looked at value by value. ``value`` is a whole number and not null."""
    keys = list(keys)
    counts = rows.groupBy(*keys, F.col(value).cast("long").alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_value") / bucket))
    rising = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_size"))
    buckets = buckets.select("*", F.sum("_size").over(rising).alias("_upto"), F.sum("_size").over(Window.partitionBy(*keys)).alias("n"))
    before = F.col("_upto") - F.col("_size")
    middle = buckets.where((2 * F.col("_upto") >= F.col("n")) & (2 * before <= F.col("n"))).select(*keys, "_bucket", "n", before.alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    placed = counts.join(middle, [*keys, "_bucket"]).withColumn("_place", F.col("_before") + F.sum("_n").over(inside))
    low = F.min(F.when(2 * F.col("_place") >= F.col("n"), F.col("_value")))
    high = F.min(F.when(2 * F.col("_place") > F.col("n"), F.col("_value")))
    return placed.groupBy(*keys, "n").agg(((low + high) / 2).alias("median"))
