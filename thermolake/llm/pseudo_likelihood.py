"""Scores documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it.
The summed log-probabilities of all words of a text score it: fluent prose
scores higher per word than word salad, lists or markup.

The vocabulary is counted over all documents and grows with them. Each listed
word has an output of its own, which starts from the word's count; the network
learns how the context changes it. Rarer words share one output, whose
probability is divided by their number. An output is chosen in three steps, so
a prediction costs only the cube root of the vocabulary.

Training is one pass over every
document: each task starts from the same weights and follows the gradient over
its own documents, and the results are averaged by the number of words seen.
Only the listed words and the weights reach Spark's driver; both grow about
with the square root of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table, written
from thermolake.llm.textbytes import IS_SPACE, SpanHashes, flat, in_slices, spans

STEPS = 3
HIDDEN = 16
# Places of the context words, seen from the masked one.
CONTEXT = (-2, -1, 1, 2)
BATCH_WORDS = 4096
STEP = 0.05
# Keeps the exponential of a score, a sum over the hidden values, a finite number.
MOST_WEIGHT = 80 / HIDDEN
# A word is listed if it occurs twice, and as often as the square root of the
# corpus' words divided by this.
LISTED_SHARE = 400
UNLISTED = 0

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The listed words by their sorted keys, each with its number; frequent
    words have low numbers, and ``UNLISTED`` stands for all others."""

    keys: np.ndarray
    numbers: np.ndarray
    # For each step, the logarithms of each choice's share of the counts, by the
    # choices of the steps before.
    counts: list[np.ndarray]
    n_unlisted: int

    @property
    def choices(self) -> int:
        return len(self.counts[0])

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), UNLISTED)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], UNLISTED)

    def path(self, words: np.ndarray) -> list[np.ndarray]:
        """The choice of each step that leads to the words."""
        return [words // self.choices**k % self.choices for k in range(STEPS)]

    def inputs(self, words: np.ndarray) -> np.ndarray:
        """The row of context weights of each word. Half of the rows belong to
        the most frequent words, the others are shared."""
        own = self.choices**2 // 2
        return np.where(words < own, words, own + words % (self.choices**2 - own))


def vocabulary(keys: np.ndarray, counts: np.ndarray, n_unlisted: int, unlisted_count: int) -> Vocabulary:
    """Listed words with their counts, and how many others there are and how
    often these occur. One more is added for a word that was never seen."""
    choices = 2
    while choices**STEPS <= len(keys):
        choices += 1
    tree = np.zeros(choices**STEPS)
    tree[UNLISTED] = unlisted_count + 1
    order = np.lexsort((keys, -counts))
    tree[1 : len(keys) + 1] = counts[order]
    tree = tree.reshape([choices] * STEPS).T
    sums = [tree.sum(axis=tuple(range(k + 1, STEPS))) for k in range(STEPS)]
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.arange(1, len(keys) + 1)
    by_key = np.argsort(keys)
    # What has no words gets a logarithm that is as good as minus infinity.
    shares = [one / np.maximum(one.sum(axis=-1, keepdims=True), 1) for one in sums]
    logs = [np.where(one > 0, np.log(np.maximum(one, 1e-300)), -500).astype(np.float32) for one in shares]
    return Vocabulary(keys[by_key], numbers[by_key], logs, n_unlisted + 1)


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word of all texts, and where each text begins."""
    data, offsets = flat(column)
    begins, ends = spans(~IS_SPACE[data], offsets)
    return SpanHashes(data).of(begins, ends).view(np.int64), np.searchsorted(begins, offsets)


def count_words(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_slices(batch, "text"):
                keys, n = np.unique(_word_keys(piece.column(0))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["word", "n"])

    counted = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "word long, n long")
    counted = written(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    listed = counted.where(F.col("n") >= max(2.0, total**0.5 / LISTED_SHARE)).toArrow()
    keys, counts = listed.column("word").to_numpy(), listed.column("n").to_numpy()
    return vocabulary(keys, counts, distinct - len(keys), total - int(counts.sum()))


def _shapes(choices: int) -> dict[str, tuple[int, ...]]:
    return {"context": (len(CONTEXT), choices**2 + 1, HIDDEN), **{f"step{k}": (HIDDEN, choices) for k in range(STEPS)}}


def _unpacked(values: np.ndarray, choices: int) -> Weights:
    shapes = _shapes(choices)
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(values, cuts))}


def starting_weights(choices: int) -> np.ndarray:
    """Small random weights, the same ones everywhere."""
    size = sum(int(np.prod(shape)) for shape in _shapes(choices).values())
    return np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32)


def numbered_words(column: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each word of all texts, the rows of its context words (one
    column for each place, the last row beyond the text), and where each text
    begins."""
    keys, firsts = _word_keys(column)
    words = known.numbers_of(keys)
    inputs = known.inputs(words)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    context = np.full((len(words), len(CONTEXT)), known.choices**2)
    for k, away in enumerate(CONTEXT):
        at = np.arange(max(0, -away), min(len(words), len(words) - away))
        at = at[owner[at] == owner[at + away]] if len(at) else at
        context[at, k] = inputs[at + away]
    return words, context, firsts


def _shares(net: Weights, known: Vocabulary, path: list[np.ndarray], context: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The hidden values, and for each step the share of every choice before the
    shares are made to add up to 1."""
    hidden = net["context"][0][context[:, 0]]
    for k in range(1, len(CONTEXT)):
        hidden += net["context"][k][context[:, k]]
    np.tanh(hidden, out=hidden)
    steps = []
    for k in range(STEPS):
        scores = hidden @ net[f"step{k}"]
        scores += known.counts[k][tuple(path[:k])]
        steps.append(np.exp(scores, out=scores))
    return hidden, steps


def log_probabilities(net: Weights, known: Vocabulary, words: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The log-probability of each word given the words around it."""
    out = np.where(words == UNLISTED, -np.log(known.n_unlisted), 0.0)
    for at in range(0, len(words), BATCH_WORDS):
        path = known.path(words[at : at + BATCH_WORDS])
        for choice, shares in zip(path, _shares(net, known, path, context[at : at + BATCH_WORDS])[1]):
            chosen = shares[np.arange(len(choice)), choice]
            out[at : at + BATCH_WORDS] += np.log(chosen / _row_sums(shares))
    return out


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[1], rows.dtype)


class _Learner:
    """Follows the gradient with a step for each weight that shrinks with the
    slopes it has met."""

    def __init__(self, values: np.ndarray, known: Vocabulary):
        self.values, self.known = values.copy(), known
        self.net = _unpacked(self.values, known.choices)
        self.met = _unpacked(np.full(len(values), 1e-6, np.float32), known.choices)

    def learn(self, words: np.ndarray, context: np.ndarray) -> None:
        path = self.known.path(words)
        hidden, steps = _shares(self.net, self.known, path, context)
        back = np.zeros_like(hidden)
        for k, (choice, wrong) in enumerate(zip(path, steps)):
            wrong /= _row_sums(wrong)[:, None]
            wrong[np.arange(len(words)), choice] -= 1
            back += wrong @ self.net[f"step{k}"].T
            self._move(f"step{k}", slice(None), hidden.T @ wrong)
            np.clip(self.net[f"step{k}"], -MOST_WEIGHT, MOST_WEIGHT, out=self.net[f"step{k}"])
        back *= 1 - hidden**2
        for k in range(len(CONTEXT)):
            seen, slope = _summed(context[:, k], back)
            self._move("context", (k, seen), slope)

    def _move(self, name: str, at: object, slope: np.ndarray) -> None:
        self.met[name][at] += slope**2
        self.net[name][at] -= STEP * slope / np.sqrt(self.met[name][at])


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the rows of each."""
    seen, place = np.unique(keys, return_inverse=True)
    width = rows.shape[1]
    cells = (place[:, None] * width + np.arange(width)).ravel()
    return seen, np.bincount(cells, rows.ravel(), len(seen) * width).reshape(-1, width).astype(rows.dtype)


def train(docs: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights from one pass over all texts; the starting ones if there is no
    word to learn from."""
    start = starting_weights(known.choices)
    sent = docs.sparkSession.sparkContext.broadcast((start, known))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, seen = _Learner(*sent.value), 0
        for batch in batches:
            for piece in in_slices(batch, "text"):
                words, context, _ = numbered_words(piece.column(0), learner.known)
                # Mixed, so that one long text does not fill a step.
                order = np.random.default_rng(len(words)).permutation(len(words))
                for at in range(0, len(words), BATCH_WORDS):
                    learner.learn(words[order[at : at + BATCH_WORDS]], context[order[at : at + BATCH_WORDS]])
                seen += len(words)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(learner.values))), pa.array(learner.values.astype(np.float64) * seen), pa.array(np.full(len(learner.values), seen))],
                names=["place", "weighted", "seen"],
            )

    learned = docs.select("text").where("text IS NOT NULL").mapInArrow(learn, "place long, weighted double, seen long")
    mean = learned.groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("value")).toArrow()
    values = start.copy()
    values[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
    return values


def scored(docs: DataFrame, known: Vocabulary, values: np.ndarray) -> DataFrame:
    """doc_id, n_words, log_prob (the sum over all words) and mean_log_prob for
    every row of ``docs``. A text without words, or a null one, has a sum of 0
    and no mean. Columns other than doc_id and text are not read."""
    sent = docs.sparkSession.sparkContext.broadcast((known, values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = sent.value
        net = _unpacked(values, known.choices)
        for batch in batches:
            for piece in in_slices(batch, "text"):
                words, context, firsts = numbered_words(piece.column(1), known)
                sums = np.r_[0, np.cumsum(log_probabilities(net, known, words, context))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.diff(firsts)), pa.array(np.diff(sums[firsts]))],
                    names=["doc_id", "n_words", "log_prob"],
                )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_words long, log_prob double")
    return found.withColumn("mean_log_prob", F.try_divide("log_prob", "n_words"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every stored document under a network trained on all."""
    docs = stored_table(spark, folder, "documents")
    known = count_words(docs)
    return scored(docs, known, train(docs, known))
