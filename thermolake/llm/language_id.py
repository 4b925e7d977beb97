"""Language identification with multinomial naive Bayes over hashed character
n-grams.

Counting runs over every document that may be learned from: each task counts
its n-grams per language, Spark adds the counts up, and only the finished
matrix of log-probabilities, whose size is fixed by the number of hash bins
and languages, is broadcast. Scoring looks up the bins of a text and adds
their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table
from thermolake.llm.textbytes import flat, in_slices, running

BINS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row for each of ``languages`` and a column per bin."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point of the basic plane, 0 for
    everything that is not a letter."""
    table = np.zeros(1 << 16, np.uint32)
    for point in range(1 << 16):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            table[point] = ord(small) if len(small) == 1 else point
    return table


def letters_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts back to back, with other characters than
    letters as 0 and one more 0 in front of each text, and the text offsets."""
    data, offsets = flat(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    offsets = running((data & 0xC0) != 0x80)[offsets]
    table = _letters()
    letters = table[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]).tolist():
        letters[points == point] = point if chr(point).isalpha() else 0
    shifted = offsets + np.arange(len(offsets))
    out = np.zeros(shifted[-1], np.uint32)
    out[np.arange(len(points)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = letters
    return out, shifted


def bins_of(letters: np.ndarray, order: int) -> np.ndarray:
    """The hash bin of the n-gram that ends at each place, or ``BINS`` where it
    holds no letter or begins before the first place."""
    key = np.full(len(letters), order, np.uint64)
    any_letter = np.zeros(len(letters), bool)
    for back in range(order):
        at = np.zeros(len(letters), np.uint32)
        at[back:] = letters[: len(letters) - back]
        any_letter |= at > 0
        key = (key ^ at) * np.uint64(0x9E3779B97F4A7C15)
    bins = (key >> np.uint64(49)).astype(np.int64)
    bins[~any_letter] = BINS
    bins[: order - 1] = BINS
    return bins


def train(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """Counts the n-grams of every row whose text and language are known. With
    no such row the model knows no language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in in_slices(batch, "text"):
                letters, offsets = letters_of(piece.column(0))
                names = np.array(piece.column(1).to_pylist(), object)
                owner = np.repeat(np.arange(len(names)), np.diff(offsets))
                grams = [bins_of(letters, order) for order in ORDERS]
                for name in set(names.tolist()):
                    mine = (names == name)[owner]
                    total = counts.setdefault(name, np.zeros(BINS + 2, np.int64))
                    for bins in grams:
                        total[: BINS + 1] += np.bincount(bins[mine], minlength=BINS + 1)
                    total[BINS] = 0
                    total[BINS + 1] += int((names == name).sum())
        for name, total in counts.items():
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(full)), pa.array(full), pa.array(total[full])], names=["lang", "bin", "n"]
            )

    known = docs.select("text", F.col(language).alias("lang")).where("text is not null and lang is not null")
    rows = known.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    names, at = np.unique(np.array(found.column("lang").to_pylist(), object), return_inverse=True)
    counts = np.zeros((len(names), BINS + 2))
    counts[at.astype(np.int64), found.column("bin").to_numpy()] = found.column("n").to_numpy()
    smooth = counts[:, :BINS] + 0.5
    log_probs = np.zeros((len(names), BINS + 1), np.float32)
    log_probs[:, :BINS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return LanguageModel(names.tolist(), np.log(counts[:, -1] / max(1, counts[:, -1].sum())), log_probs)


def predict(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability. A text without
    a letter is unknown, with probability 0. Ties go to the first name."""
    letters, offsets = letters_of(column)
    scores = np.tile(model.priors, (len(offsets) - 1, 1))
    for order in ORDERS if model.languages else ():
        bins = bins_of(letters, order)
        for k in range(len(model.languages)):
            sums = np.zeros(len(bins) + 1)
            np.cumsum(model.log_probs[k][bins], dtype=np.float64, out=sums[1:])
            scores[:, k] += sums[offsets[1:]] - sums[offsets[:-1]]
    known = np.diff(running(letters > 0)[offsets]) > 0
    if not model.languages:
        return [UNKNOWN] * len(known), np.zeros(len(known))
    best = scores.argmax(axis=1)
    sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known.tolist())], sure * known


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row; nothing but the text decides.
    A null text is unknown."""
    model_sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_slices(batch, "text"):
                names, sure = predict(piece.column(1), model_sent.value)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(names, pa.string()), pa.array(sure)], names=["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )


def held_out() -> Column:
    """A fixed quarter of all document ids, which training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from the documents that
    are not held out."""
    docs = stored_table(spark, folder, "documents")
    found = identified(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
