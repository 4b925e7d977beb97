"""Removal of long byte strings that occur more than once in a corpus.

Every byte that lies in a 200-byte string which also starts anywhere else, in
the same text or another, is removed. Suffix arrays find these strings: they
put suffixes with a common beginning side by side. Sorting the suffixes of a
whole corpus would move every byte many times, so the array is built in shards
that hold only what can match:

1. Each 200-byte window is represented by an anchor inside it, the 50-byte
   string with the smallest hash. Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a text gives one region (the
   bytes of all windows of one anchor) for about every 75 bytes.
2. Regions whose anchor occurs once cannot match. Regions that are equal
   throughout match throughout.
3. Different regions with one anchor may share some of their windows: the
   borders of copied passages. A window has 75 more bytes on one side of its
   anchor, so only regions that share these can. They meet in a shard, whose
   suffix array is built by induced sorting and tells which windows occur twice.

An anchor with very many different regions would fill a shard by itself. Its
windows are counted by hashes instead, which spreads them evenly: first many
neighbouring windows at a time, then fewer where these leave it open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.suffix_array import common_prefixes, suffix_array
from thermolake.llm.tables import stored_table, written
from thermolake.llm.textbytes import SpanHashes, flat, in_slices, repeated, running, spans

LENGTH = 200
ANCHOR_BYTES = 50
# More different regions than this at one anchor are compared by hashes.
SHARD_REGIONS = 500
SHARD_BYTES = 1 << 20
TASK_REGIONS = 20_000
# Neighbouring windows that are counted together, step by step.
BLOCKS = (64, 16, 4, 1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values: the smaller of what
    is smallest up to the end of a block and from the start of the next."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _region_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in in_slices(batch, "text"):
            data, offsets = flat(piece.column(2))
            if len(data) < LENGTH:
                continue
            hashes = SpanHashes(data)
            at = np.arange(len(data) - ANCHOR_BYTES + 1)
            anchors = hashes.of(at, at + ANCHOR_BYTES)
            # The place in the low half breaks ties by the leftmost anchor.
            ranked = (anchors & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
            anchor = (_window_minima(ranked, LENGTH - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
            inside = at[: len(anchor)] + LENGTH <= offsets[owner + 1]
            same = (anchor[1:] == anchor[:-1]) & inside[1:] & inside[:-1]
            first = np.flatnonzero(inside & ~np.r_[False, same])
            last = np.flatnonzero(inside & ~np.r_[same, False])
            rows = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0).take(rows),
                    piece.column(1).take(rows),
                    pa.array(first - offsets[owner[first]]),
                    pa.array((last - first + LENGTH).astype(np.int32)),
                    pa.array(anchors[anchor[first]].view(np.int64)),
                    pa.array(hashes.of(first, last + LENGTH).view(np.int64)),
                ],
                names=["id", "text_key", "start", "length", "anchor", "region"],
            )


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed regions of each text."""
    for batch in batches:
        for piece in in_slices(batch, "text", most=1 << 20):
            data, offsets = flat(piece.column(0))
            listed = piece.column(1)
            owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            anchor, region, start, length = listed.flatten().flatten()
            start = offsets[owner] + start.to_numpy()
            whole = data.tobytes()
            cut = [whole[a:b] for a, b in zip(start.tolist(), (start + length.to_numpy()).tolist())]
            yield pa.RecordBatch.from_arrays([anchor, region, pa.array(cut, pa.binary())], names=["anchor", "region", "bytes"])


def _runs(rows: pa.Table, window: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """The byte runs, per region, that the marked windows cover back to back."""
    first, last = spans(window, offsets)
    owner = np.searchsorted(offsets, first, side="right") - 1
    begin = offsets[owner]
    return pa.RecordBatch.from_arrays(
        [
            *(rows.column(k).take(pa.array(owner)).combine_chunks() for k in (0, 1)),
            pa.array((first - begin).astype(np.int32)),
            pa.array((last - 1 - begin + LENGTH).astype(np.int32)),
        ],
        names=["anchor", "region", "from", "to"],
    )


def _anchor_places(hashes: SpanHashes, anchors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the anchor of each region lies: the first place in it that looks
    like the anchor."""
    owner = np.repeat(np.arange(len(anchors)), np.diff(offsets))
    at = np.arange(offsets[-1] - ANCHOR_BYTES + 1)
    places = np.flatnonzero(hashes.of(at, at + ANCHOR_BYTES).view(np.int64) == anchors[owner[at]])
    return places[np.unique(owner[places], return_index=True)[1]]


def _may_match(anchors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which regions share their anchor and the bytes on one side of it, half of
    what a window has left, with another one."""
    hashes = SpanHashes(data)
    anchor = _anchor_places(hashes, anchors, offsets)
    side = (LENGTH - ANCHOR_BYTES) // 2
    before = np.flatnonzero(anchor - side >= offsets[:-1])
    after = np.flatnonzero(anchor + ANCHOR_BYTES + side <= offsets[1:])
    starts = np.r_[anchor[before] - side, anchor[after]]
    shared, _ = repeated(hashes.of(starts, starts + ANCHOR_BYTES + side))
    found = np.zeros(len(anchors), bool)
    found[np.r_[before, after][shared]] = True
    return found


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Builds a suffix array over all regions of some anchors at a time and
    marks windows that share their whole length with a neighbour in it. Rows
    come sorted by anchor."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.filter(pa.array(_may_match(rows.column(0).to_numpy(), *flat(rows.column(2)))))
        data, offsets = flat(rows.column(2))
        if not len(data):
            return _runs(rows, np.zeros(0, bool), offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        # A 0 ends each region; no window holds one.
        text = np.zeros(len(data) + len(offsets) - 1, np.int64)
        place = np.arange(len(data)) + owner
        text[place] = data.astype(np.int64) + 1
        order = suffix_array(text)
        far = common_prefixes(text, order) >= LENGTH
        twice = far.copy()
        twice[order[:-1]] |= far[order[1:]]
        return _runs(rows, twice[place] & (np.arange(len(data)) + LENGTH <= offsets[owner + 1]), offsets)

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch.column(2).nbytes
        if size < SHARD_BYTES:
            continue
        rows = pa.Table.from_batches(waiting)
        anchors = rows.column(0).to_numpy()
        cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
        if cut:
            yield from _in_shards(rows.slice(0, cut), compare)
        waiting = rows.slice(cut).to_batches()
        size = sum(part.column(2).nbytes for part in waiting)
    if waiting:
        yield from _in_shards(pa.Table.from_batches(waiting), compare)


def _in_shards(rows: pa.Table, compare: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole anchors, about ``SHARD_BYTES`` at a time."""
    anchors = rows.column(0).to_numpy()
    begins = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, np.int64)
    sizes = np.r_[0, np.cumsum(np.diff(flat(rows.column(2))[1]))]
    shard = sizes[begins] // SHARD_BYTES
    cuts = [*begins[np.flatnonzero(np.diff(shard, prepend=-1))].tolist(), len(anchors)]
    for start, stop in zip(cuts, cuts[1:]):
        yield compare(rows.slice(start, stop - start))


def _with_anchor_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in in_slices(batch, "bytes", most=1 << 18):
            data, offsets = flat(piece.column(2))
            place = _anchor_places(SpanHashes(data), piece.column(0).to_numpy(), offsets) - offsets[:-1]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(place.astype(np.int32))], names=["anchor", "region", "bytes", "place"])


def _blocks(regions: DataFrame, size: int) -> DataFrame:
    """The windows ``low`` to ``high`` of each region in blocks of up to ``size``.
    A window's number is how far its anchor lies from its start, so equal windows
    have equal numbers. ``core`` stands for the bytes that all windows of the
    block have in common, ``whole`` for all bytes of those in the region."""
    begins = F.sequence(F.col("low") - F.col("low") % size, F.col("high"), F.lit(size))
    cut = regions.withColumn("block", F.explode(begins)).withColumns(
        {"low": F.greatest("low", "block"), "high": F.least("high", F.col("block") + size - 1)}
    )
    span = lambda start, length: F.xxhash64(F.substring("bytes", F.col("place") - start + 1, length))
    return cut.withColumns(
        {"core": span(F.col("block"), F.lit(LENGTH + 1 - size)), "whole": span(F.col("high"), F.col("high") - F.col("low") + LENGTH)}
    ).drop("block")


def _single_windows(regions: DataFrame) -> DataFrame:
    """``anchor``, ``region``, ``first`` and ``last``: the windows of each region
    that occur once. Where the core of a block occurs once, so do all its windows.
    Blocks that are equal throughout hold none; one of them stays, ``known`` to be
    repeated, for others to be compared with. What is left is cut further."""
    windows = F.length("bytes") - LENGTH
    left = regions.mapInArrow(_with_anchor_places, "anchor long, region long, bytes binary, place int")
    left = left.withColumns({"low": F.col("place") - windows, "high": F.col("place"), "known": F.lit(False)})
    found = []
    for size in BLOCKS:
        blocks = written(_blocks(left, size), "window-blocks")
        # Blocks are counted before they are shuffled, and one that occurs once
        # tells by itself where it belongs.
        where = F.struct("anchor", "region", "low", "high", "place", "known")
        once = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min(where).alias("at")).where("n = 1").select("at.*")
        once = written(once, "single-windows")
        found.append(once.where("NOT known").select("anchor", "region", (F.col("place") - F.col("high")).alias("first"), (F.col("place") - F.col("low")).alias("last")))
        one = F.struct("anchor", "region", "bytes", "place", "low", "high")
        alike = blocks.join(once, ["anchor", "region", "low"], "left_anti").groupBy("whole")
        alike = alike.agg(F.min(one).alias("one"), (F.max("known") | (F.count("*") > 1)).alias("known"))
        left = alike.select("one.*", "known")
    return reduce(DataFrame.unionByName, found)


def _between_single_windows(regions: DataFrame) -> DataFrame:
    """The byte runs of each region that its repeated windows cover, found as
    what lies between the windows that occur once."""
    single = _single_windows(regions).groupBy("anchor", "region").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("single"))
    sized = regions.select("anchor", "region", (F.length("bytes") - LENGTH + 1).alias("windows"))
    none = F.array().cast("array<int>")
    before = F.concat(F.array(F.lit(-1)), F.coalesce("single.last", none))
    after = F.concat(F.coalesce("single.first", none), F.array("windows"))
    run = lambda a, b: F.struct((a + 1).alias("from"), (b + LENGTH - 1).alias("to"))
    runs = sized.join(single, ["anchor", "region"], "left").select("anchor", "region", F.zip_with(before, after, run).alias("runs"))
    return runs.select("anchor", "region", F.inline(F.filter("runs", lambda r: r["to"] - r["from"] >= LENGTH)))


def _repeated_parts(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """``anchor``, ``region``, ``from`` and ``to``: the bytes of each region
    that lie in a repeated window."""
    where = F.struct("id", "text_key", "start", "length")
    distinct = regions.groupBy("anchor", "region").agg(F.count("*").alias("n"), F.min(where).alias("at"))
    distinct = written(distinct, "passage-regions")
    whole = distinct.where("n > 1").select("anchor", "region", F.lit(0).alias("from"), F.col("at.length").alias("to"))

    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("n").alias("least"))
    # Where every region of an anchor occurs twice, nothing is left to compare.
    mixed = distinct.join(variants.where("variants > 1 AND least = 1"), "anchor")
    listed = mixed.groupBy("at.id", "at.text_key").agg(
        F.collect_list(F.struct("anchor", "region", "at.start", "at.length")).alias("listed")
    )
    one_each = texts.join(listed, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("text", "listed")
    cut = one_each.mapInArrow(_cut_regions, "anchor long, region long, bytes binary")
    cut = written(cut.join(variants.select("anchor", "variants"), "anchor").select("anchor", "region", "bytes", "variants"), "passage-texts")

    few = cut.where(F.col("variants") <= SHARD_REGIONS).select("anchor", "region", "bytes")
    # Sorting suffixes takes far longer than reading them, so the tasks are
    # counted by the regions.
    shards = few.repartition(few.count() // TASK_REGIONS + 1, "anchor").sortWithinPartitions("anchor")
    compared = shards.mapInArrow(_compare_regions, "anchor long, region long, from int, to int")
    counted = _between_single_windows(cut.where(F.col("variants") > SHARD_REGIONS).select("anchor", "region", "bytes"))

    once = distinct.where("n = 1").select("anchor", "region")
    parts = compared.unionByName(counted).join(once, ["anchor", "region"], "left_semi")
    return written(whole.unionByName(parts), "repeated-parts")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in in_slices(batch, "text"):
            data, offsets = flat(piece.column(1))
            listed = piece.column(2)
            sizes = pc.fill_null(listed.value_lengths(), 0).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(listed)), sizes)
            begin, end = (part.to_numpy() + offsets[owner] for part in listed.flatten().flatten())
            edges = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(edges[: len(data)]) > 0
            first, _ = spans(gone, offsets)
            kept = running(~gone)[offsets]
            left = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(listed), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]
            )
            n_bytes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0),
                    pa.array(n_bytes),
                    pa.array(n_bytes - np.diff(kept)),
                    pa.array(np.diff(np.searchsorted(first, offsets))),
                    left.cast(pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs
    removed) and ``kept``, the bytes that are left. These need not be valid
    UTF-8, as a passage may begin inside a character. A null text counts as
    empty; rows that repeat a text of 200 bytes or more lose all of it, with
    equal ids or not. Columns other than doc_id and text are not read."""
    doc_id = F.col("doc_id").cast("long")
    # The short key tells apart texts that have one id.
    texts = docs.select(F.coalesce(doc_id, F.xxhash64("text")).alias("id"), F.hash("text").alias("text_key"), "text", doc_id.alias("doc_id"))
    regions = texts.select("id", "text_key", "text").mapInArrow(_region_rows, "id long, text_key int, start long, length int, anchor long, region long")
    regions = written(regions, "passages")
    parts = regions.join(_repeated_parts(texts, regions), ["anchor", "region"])
    found = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    covered = parts.groupBy("id", "text_key").agg(F.collect_list(found).alias("spans"))
    marked = texts.join(written(covered, "covered-spans"), ["id", "text_key"], "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored document loses to repeated passages, with a digest of
    the bytes that are left."""
    found = cut_repeated_passages(stored_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
