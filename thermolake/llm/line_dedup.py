"""Line deduplication by deletion neighbourhoods, with the earliest line kept.

A line repeats another if their words are equal, or if one word was changed,
added or left out in a line that is long enough. Equal lines are found at any
length, so menus, footers and lines of scripts without blanks count too; only
lines without a word always stay. Lines at a distance of one word share a variant: the line with one word deleted, or as it is. Variants are
hashed and grouped, and the earliest line of each group outlives the others.

Deleting from every line would cost a row per word of the corpus. One edit
leaves the first or the second half of a line as it was, so only lines that
share a half with another line get variants.

Lines are ordered by doc_id, then by their place in the text. Rows with one
doc_id count as one document: where they hold the same line at the same place,
none of them is the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thermolake.llm.tables import stored_table, written
from thermolake.llm.textbytes import IS_SPACE, SpanHashes, flat, in_slices, lines, mixed, spans

# One edit may separate lines from this length on.
EDIT_WORDS = 10


class _Lines:
    """The lines of a column of texts as runs of words."""

    def __init__(self, column: pa.Array):
        data, offsets = flat(column)
        begins, ends = spans(~IS_SPACE[data], offsets)
        starts, stops, self.owner = lines(data, offsets)
        self.first, self.last = np.searchsorted(begins, starts), np.searchsorted(begins, stops)
        self.place = np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner)
        self.words = SpanHashes(SpanHashes(data).of(begins, ends))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in in_slices(batch, "text"):
            found = _Lines(piece.column(2))
            worded = np.flatnonzero(found.last > found.first)
            first, last = found.first[worded], found.last[worded]
            size = last - first
            # Lines whose lengths differ by one share the half of one length.
            halves = np.stack([
                mixed(found.words.of(first, first + size // 2)),
                mixed(found.words.of(first, first + (size + 1) // 2)),
                found.words.of(last - size // 2, last),
                found.words.of(last - (size + 1) // 2, last),
            ], axis=1).view(np.int64)
            use = np.tile(size >= EDIT_WORDS, (4, 1)).T & np.c_[np.ones((len(size), 1), bool), size % 2 > 0, np.ones((len(size), 1), bool), size % 2 > 0]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0).take(pa.array(found.owner[worded])),
                    piece.column(1).take(pa.array(found.owner[worded])),
                    pa.array(found.place[worded]),
                    pa.array(found.words.of(first, last).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(use.sum(axis=1))], pa.int32()), pa.array(halves[use])),
                ],
                names=["doc_id", "text_key", "line", "line_key", "halves"],
            )


def _variant_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each listed line: its own key with place -1, and a key for each word
    that is left out, with the place of that word."""
    for batch in batches:
        for piece in in_slices(batch, "text", most=1 << 20):
            found = _Lines(piece.column(0))
            listed = piece.column(1)
            owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            at = np.searchsorted(found.owner, owner) + listed.flatten().to_numpy()
            first, last = found.first[at], found.last[at]
            size = last - first
            of = np.repeat(np.arange(len(at)), size)
            word = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            own = found.words.of(first, last)
            keys = np.r_[own, found.words.without(first[of], last[of], first[of] + word)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.r_[np.full(len(at), -1), word], pa.int32()), pa.array(np.r_[own, own[of]].view(np.int64))],
                names=["variant", "place", "line_key"],
            )


def _order(doc_id: str, line: str) -> Column:
    """Sorts lines by doc_id, rows without one last, then by place."""
    whole = F.coalesce(F.col(doc_id).cast("decimal(20,0)"), F.lit("9999999999999999999").cast("decimal(20,0)"))
    return (whole * F.lit(10**12).cast("decimal(13,0)") + F.col(line)).cast("decimal(36,0)")


def _near_copies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The line_key of each line that is one edit away from an earlier one."""
    halves = distinct.select("line_key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("line_key").distinct().join(distinct, "line_key")
    candidates = written(candidates.select("line_key", "first", "doc_id", "text_key", "line"), "lines-to-compare")
    listed = candidates.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_list("line").alias("lines"))
    texts = docs.select("doc_id", "text_key", "text").join(listed, _same_text(), "inner").select("text", "lines")
    variants = texts.mapInArrow(_variant_rows, "variant long, place int, line_key long").distinct()
    variants = written(variants.join(candidates.select("line_key", "first"), "line_key"), "line-variants")
    # One word changed: the same word is left out. One word more or less: the
    # shorter line is whole.
    changed = variants.where("place >= 0").groupBy("variant", "place").agg(F.min("first").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    late = variants.join(changed, ["variant", "place"]).where("first > earliest").select("line_key")
    whole = variants.where("place < 0").select("variant", F.col("first").alias("whole_first"), F.col("line_key").alias("whole_key"))
    longer = variants.where("place >= 0").join(whole, "variant")
    late_longer = longer.where("first > whole_first").select("line_key")
    late_whole = longer.where("first < whole_first").select(F.col("whole_key").alias("line_key"))
    return late.union(late_longer).union(late_whole).distinct()


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(one: str | None, places: np.ndarray | None) -> str | None:
        if places is None or one is None:
            return one
        gone = set(places.tolist())
        return "\n".join([line for k, line in enumerate(one.split("\n")) if k not in gone])

    return pd.Series([cut(*pair) for pair in zip(text, dropped)], dtype=object)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` (a struct of all its columns), with the
    ``text`` that is left and the number of lines ``dropped``. No row is lost:
    a text that repeats earlier lines throughout becomes empty. Null texts stay
    null and empty ones empty."""
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    found = keyed.select("doc_id", "text_key", "text").mapInArrow(
        _line_rows, "doc_id long, text_key long, line long, line_key long, halves array<long>"
    )
    found = written(found.withColumn("first", _order("doc_id", "line")), "lines")
    firsts = found.groupBy("line_key").agg(F.min("first").alias("first"), F.count("*").alias("n"))
    where_first = found.join(firsts, ["line_key", "first"]).dropDuplicates(["line_key"])
    distinct = written(where_first, "distinct-lines")
    near = _near_copies(keyed, distinct).withColumn("near", F.lit(True))
    verdicts = distinct.select("line_key", F.col("first").alias("earliest"), "n").join(near, "line_key", "left").where("near or n > 1")
    # Written, so that Spark can split the rows of a very common line in the join.
    late = found.join(written(verdicts.drop("n"), "repeated-lines"), "line_key").where("near or first > earliest")
    dropped = late.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set("line").alias("lines"))
    left = keyed.join(written(dropped, "dropped-lines"), _same_text(), "left")
    return left.select("row", _without_lines("text", "lines").alias("text"), F.greatest(F.lit(0), F.size("lines")).alias("dropped"))


def with_lines_deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns as they are, but for the text."""
    other = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return dedup_lines(docs).select(*other)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with the text that is left and what was dropped."""
    found = dedup_lines(stored_table(spark, folder, "documents"))
    n_lines = F.size(F.split("row.text", "\n")).alias("n_lines")
    return found.select("row.doc_id", F.coalesce(n_lines, F.lit(0)).alias("n_lines"), F.col("dropped").alias("n_dropped"), "text")
