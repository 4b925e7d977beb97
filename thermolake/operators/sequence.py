"""Ordered windows that stay balanced when one key holds much of the data.

A window partitioned by device alone sends all rows of a device to one task;
with one device sending a large share of all readings, that task would sort a
large share of the table. ``ordered_with_previous`` splits every key's window
by a bucket of the leading order column (for example the hour of a timestamp),
ranks rows within each (key, bucket), and stitches buckets together with a
small per-bucket summary: its row count gives the rank offset and its last row
gives the predecessor of the next bucket's first row. The summary has one row
per (key, bucket), so the hot key's share of the work is spread over its
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``seq`` (1-based rank within ``keys`` by ``order``) and
    ``prev_<c>`` for each column in ``carry`` (its value on the row ranked
    just before; null for the first row of a key).

    ``bucket`` must be non-decreasing in ``order`` within a key, and ``order``
    must make rows unique within a key for the rank to be deterministic.
    """
    keys = list(keys)
    order = list(order)
    carry = list(carry)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(inner))
    for c in carry:
        ranked = ranked.withColumn(f"_lag_{c}", F.lag(c).over(inner))

    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order))
    summary = ranked.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"), last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_bucket").alias("_k_bucket"),
        F.coalesce(
            F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    cond = F.col("_bucket").eqNullSafe(F.col("_k_bucket"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = ranked.join(summary, cond)
    out = joined.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("int"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    drop = ["_bucket", "_rn", "_offset", "_prev_last", "_k_bucket"] + [f"_lag_{c}" for c in carry]
    drop += [f"_k_{k}" for k in keys]
    return out.drop(*drop)


def running_max(df: DataFrame, order: Sequence[str], bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows up to and including
    this one in global ``order``, computed per bucket of the leading order
    column and carried across buckets through a per-bucket summary (one row
    per bucket), so no single task sees the whole table."""
    order = list(order)
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inner = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.max("_v").over(inner))
    summary = local.groupBy("_bucket").agg(F.max("_v").alias("_bmax"))
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(F.col("_bucket").alias("_cb"), F.max("_bmax").over(across).alias("_carry"))
    j = local.join(F.broadcast(carry), F.col("_bucket") == F.col("_cb"))
    return j.withColumn(name, F.greatest("_local", "_carry")).drop("_bucket", "_v", "_local", "_cb", "_carry")


def total_before(df: DataFrame, key: str, order: str, value: str, name: str, path: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that
    come earlier in ``order``, which is unique within a key.

    The rows are stored at ``path`` in ranges of key and order. A range starts
    from the totals of those before it, so a large key takes several tasks."""
    df.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    inside = Window.partitionBy("_range", key).orderBy(order)
    ranges = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range", key).agg(F.sum(value).alias("_total"))
    totals = totals.select("_range", key, F.coalesce(F.sum("_total").over(ranges), F.lit(0)).alias("_earlier"))
    summed = rows.withColumn("_upto", F.sum(value).over(inside)).join(totals, ["_range", key])
    return summed.withColumn(name, F.col("_earlier") + F.col("_upto") - F.col(value)).drop("_range", "_earlier", "_upto")
