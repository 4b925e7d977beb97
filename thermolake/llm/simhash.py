"""SimHash near-duplicate detection over 64-bit fingerprints.

Texts with equal fingerprints are one node from the start, so copies cost
nothing more. Two fingerprints within the allowed distance agree on at least
two of five bit blocks; only fingerprints that share such a pair of blocks
meet. Where they meet, a table of Hamming distances to fixed reference
fingerprints discards most pairs: the distances of two close fingerprints to
any reference differ by no more than their own distance. What is left is
compared bit by bit.

A set of fingerprints that meet emits a spanning forest of its links, not all
its pairs. A large set is split into parts, and each pair of parts is compared
in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.components import connected_components
from thermolake.llm.tables import stored_table, written
from thermolake.llm.textbytes import mixed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
PART_FINGERPRINTS = 2000
REFERENCES = mixed(np.arange(1, 9, dtype=np.uint64))

_BLOCKS = 5
_SMALL_SET = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed integer: a bit is set if over half of the
    shingles' hashes have it. Zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and a hash of the text for each row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], names=["doc_id", "text_key", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_key long, fingerprint long")


def _block_masks() -> list[int]:
    edges = [round(64 * k / _BLOCKS) for k in range(_BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in (a | b for a, b in combinations(blocks, 2))]


def _close(near: np.ndarray, one: int, others: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """Those of ``others`` within ``most`` bits of ``one``: first by the
    distances to the references, then bit by bit."""
    left = others[np.abs(near[others] - near[one]).max(axis=1) <= most]
    return left[np.bitwise_count(prints[left] ^ prints[one]) <= most]


def _links(sets: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is joined within each set; equal ``sets`` are
    neighbours in the arrays."""
    near = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    begins = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]])
    sizes = np.diff(np.r_[begins, len(sets)])
    small = np.repeat(sizes <= _SMALL_SET, sizes)
    left, right = [], []
    for step in range(1, min(_SMALL_SET, len(sets))):
        one = np.flatnonzero((sets[step:] == sets[:-step]) & small[step:])
        one = one[np.abs(near[one + step] - near[one]).max(axis=1, initial=0) <= most]
        one = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= most]
        left.append(one)
        right.append(one + step)
    for begin, size in zip(begins[sizes > _SMALL_SET].tolist(), sizes[sizes > _SMALL_SET].tolist()):
        waiting, found = np.arange(begin, begin + size), []
        while len(waiting):
            if not found:
                found, waiting = [int(waiting[0])], waiting[1:]
            one = found.pop()
            close = _close(near, one, waiting, prints, most)
            if len(close):
                left.append(np.full(len(close), one))
                right.append(close)
                found += close.tolist()
                waiting = np.setdiff1d(waiting, close, assume_unique=True)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def close_links(prints: DataFrame, most: int = MAX_DISTANCE, part: int = PART_FINGERPRINTS) -> DataFrame:
    """Links a, b between the distinct values of ``fingerprint`` in ``prints``
    that join all that lies within ``most`` (3 at the most) differing bits,
    directly or over others."""
    if most > _BLOCKS - 2:
        raise ValueError(f"{_BLOCKS} blocks find distances up to {_BLOCKS - 2}")
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(_block_masks())))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / part)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    meeting = keyed.join(shared, "key").select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    sets = meeting.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("set"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[tuple[np.ndarray, np.ndarray]] = []

        def linked() -> pa.RecordBatch:
            sets, prints = (np.concatenate(x) for x in zip(*rest))
            a, b = _links(sets, prints, most)
            pairs = np.unique(np.sort(np.stack([prints[a], prints[b]], axis=1).view(np.int64), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            last = int(np.searchsorted(numbers, numbers[-1]))  # its set may go on in the next batch
            if rest and (last or rest[-1][0][-1] != numbers[0]):
                rest.append((numbers[:last], values[:last]))
                yield linked()
                rest = []
            elif last:
                rest = [(numbers[:last], values[:last])]
                yield linked()
                rest = []
            rest.append((numbers[last:], values[last:]))
        if rest:
            yield linked()

    return sets.repartition("set").sortWithinPartitions("set").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, text_key (a hash of the text), fingerprint, root (the same for
    all fingerprints of a component) and component_id for every row: the
    smallest doc_id that links of at most ``most`` differing bits reach. Null and empty texts share fingerprint zero, which links like
    any other. Rows without doc_id take part and never name a component; one
    made of them alone has a null id."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct, most)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = written(rooted, "rooted-fingerprints")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they are: of each
    component one row, from those with its smallest doc_id."""
    first = near_duplicates(docs, shingle_words, most).where("doc_id <=> component_id")
    kept = first.groupBy("root", F.col("component_id").alias("id")).agg(F.min("text_key").alias("text_key"))
    kept = written(kept.select("id", "text_key").distinct(), "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_key"]).select("row.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every stored document."""
    found = near_duplicates(stored_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
