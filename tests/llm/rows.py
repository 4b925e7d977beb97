"""Small tables for the tests. All texts are made up."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"{'abcdefghijklmnopqrstuvwxyz'[k % 26]}{k:x}é"[: 2 + k % 5] for k in (rng.randrange(vocabulary) for _ in range(n))]


def documents(spark, texts, extra: dict[str, str] | None = None):
    """A table of ``texts``, numbered from 0, or of (doc_id, text) pairs, with
    more columns by name and SQL expression."""
    pairs = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    rows = [(i, t, None, "made-up", len(t) if t is not None else None) for i, t in pairs]
    df = spark.createDataFrame(rows, COLUMNS)
    for name, value in (extra or {}).items():
        df = df.selectExpr("*", f"{value} AS `{name}`")
    return df


ODD_TEXTS = [None, "", " \n\t", "one", "Ünï cødé", "\n\n\n", "x " * 5000, "y" * 70_000, "one", None]
