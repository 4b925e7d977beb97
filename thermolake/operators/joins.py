"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, salts: int = SALTS) -> DataFrame:
    """Inner join of ``rows`` with ``per_key`` (few rows per key) on ``key``.

    Each row of ``per_key`` is repeated ``salts`` times, and the rows of one
    key are spread over the copies by ``spread_by``, so a busy key is joined in
    several tasks. Spark cannot split such a key by itself where ``per_key`` is
    an aggregate or where the result is grouped by the key again. The copies are
    hashed, so that ``rows`` pass by unsorted and need no memory.
    """
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    return spread.join(copies.hint("shuffle_hash"), [key, "_salt"]).drop("_salt")
