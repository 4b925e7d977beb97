"""Quality rules: a linear-chain conditional random field labels the lines of
a text as content or boilerplate, and the share of words in content lines
decides whether the document stays.

Plain rules come first: a text that is too short or repeats itself too much is
rejected whatever its lines look like. The field is trained on a bounded
number of documents with a quality label, whose label holds for all their
lines; what it learns per line is how symbols, capitals, punctuation, length
and stuttering speak for content, and how rarely the label changes from one
line to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table
from thermolake.llm.textbytes import IS_SPACE, SpanHashes, byte_class, flat, in_slices, lines, mixed, repeated, running, spans

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MIN_CONTENT_SHARE = 0.5
LABELLED_DOCS = 2000
LABELLED_CHAINS = 10_000
CHAIN_LINES = 32
FEATURES = 12

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)

_CLASSES = {
    "symbols": byte_class(SYMBOLS),
    "capitals": byte_class(bytes(range(65, 91))),
    "small": byte_class(bytes(range(97, 123)) + bytes(range(128, 256))),
    "digits": byte_class(bytes(range(48, 58))),
    "stops": byte_class(b".,;:?"),
    "calls": byte_class(b"!"),
}


@dataclass(frozen=True)
class LineField:
    """A two-label chain. ``weights`` scores content against boilerplate for
    the features of a line; ``change`` scores each pair of neighbouring labels."""

    weights: np.ndarray
    change: np.ndarray


@dataclass(frozen=True)
class _Chains:
    """Chains of lines, longest first, so that step t touches a leading part."""

    first: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(owner: np.ndarray) -> _Chains:
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[first, len(owner)])
        order = np.argsort(-sizes, kind="stable")
        return _Chains(first[order], sizes[order])

    def steps(self) -> list[np.ndarray]:
        longest = int(self.sizes[0]) if len(self.sizes) else 0
        alive = np.searchsorted(-self.sizes, -np.arange(longest), side="left")
        return [self.first[:n] + t for t, n in enumerate(alive.tolist())]


def viterbi(field: LineField, scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each line, whether the best labelling of its chain calls it content.
    ``scores`` is the score of content per line; lines of one chain are
    neighbours and share their ``owner``. Ties go to content."""
    steps = _Chains.of(owner).steps()
    best = np.stack([np.zeros(len(scores)), scores], axis=1)
    origin = np.ones((len(scores), 2), np.int8)
    for at in steps[1:]:
        ways = best[at - 1][:, :, None] + field.change[None]
        origin[at] = ways[:, 1] >= ways[:, 0]
        best[at] += ways.max(axis=1)
    label = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for at in reversed(steps[1:]):
        label[at - 1] = origin[at, label[at]]
    return label.astype(bool)


def fit(features: np.ndarray, owner: np.ndarray, content: np.ndarray, rounds: int = 150) -> LineField:
    """Maximises the conditional likelihood of the labels ``content`` by
    gradient steps with running scales, under a small quadratic penalty."""
    steps = _Chains.of(owner).steps()
    y, n = content.astype(np.int64), max(1, len(content))
    follows = np.zeros(len(y), bool)
    for at in steps[1:]:
        follows[at] = True
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][follows[1:]], y[1:][follows[1:]]), 1)
    theta = np.zeros(features.shape[1] + 4)
    mean, scale = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        change = theta[-4:].reshape(2, 2)
        emit = np.stack([np.zeros(len(y)), features @ theta[:-4]], axis=1)
        ahead, back = emit.copy(), np.zeros_like(emit)
        for at in steps[1:]:
            ways = ahead[at - 1][:, :, None] + change[None]
            ahead[at] += np.logaddexp(ways[:, 0], ways[:, 1])
        for at in reversed(steps[1:]):
            ways = change[None] + (emit[at] + back[at])[:, None, :]
            back[at - 1] = np.logaddexp(ways[:, :, 0], ways[:, :, 1])
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        slope = np.empty_like(theta)
        slope[:-4] = features.T @ (y - np.exp(both[:, 1] - total))
        later = np.flatnonzero(follows)
        pairs = ahead[later - 1][:, :, None] + change[None] + (emit[later] + back[later])[:, None, :]
        slope[-4:] = (seen - np.exp(pairs - total[later][:, None, None]).sum(axis=0)).ravel()
        slope = slope / n - 1e-4 * theta
        mean, scale = 0.9 * mean + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(scale / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


@dataclass(frozen=True)
class _Measured:
    """Counts per text, and its lines that hold a word with their features."""

    counts: dict[str, np.ndarray]
    owner: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _measure(column: pa.Array) -> _Measured:
    data, offsets = flat(column)
    texts = len(offsets) - 1
    per_text = lambda sums: sums[offsets[1:]] - sums[offsets[:-1]]
    in_word = ~IS_SPACE[data]
    begins, ends = spans(in_word, offsets)
    hashes = SpanHashes(data)

    # Windows of words that the text holds twice or more, and the words in them.
    word_owner = np.searchsorted(offsets, begins, side="right") - 1
    word_keys = hashes.of(begins, ends)
    sequence = SpanHashes(word_keys)
    at = np.arange(max(0, len(begins) - WINDOW_WORDS + 1))
    at = at[word_owner[at] == word_owner[at + WINDOW_WORDS - 1]]
    often, _ = repeated(mixed(sequence.of(at, at + WINDOW_WORDS) + word_owner[at].astype(np.uint64)))
    cover = np.zeros(len(begins) + 1, np.int64)
    np.add.at(cover, at[often], 1)
    np.add.at(cover, at[often] + WINDOW_WORDS, -1)
    in_repeat = np.cumsum(cover[:-1]) > 0

    line_from, line_to, owner = lines(data, offsets)
    first_word = np.searchsorted(begins, line_from)
    words = np.searchsorted(begins, line_to) - first_word
    real = words > 0
    line_from, line_to, owner, words, first_word = (x[real] for x in (line_from, line_to, owner, words, first_word))
    _, again = repeated(mixed(hashes.of(line_from, line_to) + owner.astype(np.uint64)))

    sums = {name: running(table[data]) for name, table in _CLASSES.items()}
    chars = running(in_word & ((data & 0xC0) != 0x80))
    size = np.maximum(1, chars[line_to] - chars[line_from])
    share = {name: (s[line_to] - s[line_from]) / size for name, s in sums.items()}
    stutters = running(np.r_[False, word_keys[1:] == word_keys[:-1]][: len(begins)])
    features = np.stack([
        np.ones(len(words)),
        np.minimum(1, 4 * share["symbols"]),
        share["symbols"] > 0.02,
        share["capitals"] / np.maximum(1e-9, share["capitals"] + share["small"]),
        share["capitals"] > share["small"],
        np.minimum(1, share["digits"]),
        np.minimum(1, 5 * share["stops"]),
        np.minimum(1, 5 * share["calls"]),
        np.minimum(1, np.log1p(words) / 5),
        words < 4,
        np.minimum(1, size / words / 20),
        (stutters[first_word + words] - stutters[first_word]) / words,
    ], axis=1).astype(np.float64) if len(words) else np.zeros((0, FEATURES))
    count = lambda owners: np.bincount(owners, minlength=texts).astype(np.int64)
    return _Measured(
        {
            "n_words": count(word_owner),
            "word_chars": per_text(chars),
            "n_symbols": per_text(sums["symbols"]),
            "n_dup_lines": count(owner[again]),
            "n_repeat_words": count(word_owner[in_repeat]),
        },
        owner, words, features,
    )


def judge(column: pa.Array, field: LineField | None) -> dict[str, np.ndarray]:
    """The measures and the verdict of each text of a column, by name."""
    measured = _measure(column)
    out = dict(measured.counts)
    n_words = out["n_words"]
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    share = np.ones(len(n_words))
    if field is not None and len(measured.words):
        content = viterbi(field, measured.features @ field.weights, measured.owner)
        inside = np.bincount(measured.owner, measured.words * content, minlength=len(n_words))
        share = np.where(n_words > 0, inside / np.maximum(1, n_words), 1.0)
    out["content_share"] = share
    out["kept"] = ~out["base_failed"] & (share >= MIN_CONTENT_SHARE)
    return out


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of the lines of labelled texts, a row per chain of at most
    ``CHAIN_LINES`` neighbouring lines. Texts that the plain rules reject are
    left out, as the field never decides on them."""
    for batch in batches:
        for piece in in_slices(batch, "text"):
            passed = pa.array(~judge(piece.column(0), None)["base_failed"])
            piece = piece.filter(passed)
            measured = _measure(piece.column(0))
            place = np.arange(len(measured.owner)) - np.searchsorted(measured.owner, measured.owner)
            begins = np.flatnonzero(place % CHAIN_LINES == 0)
            ends = np.r_[begins[1:], len(place)].astype(np.int64)
            values = measured.features.astype("<f4")
            owner = pa.array(measured.owner[begins])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(1).take(owner),
                    pa.array(place[begins]),
                    piece.column(2).take(owner),
                    pa.array([values[i:j].tobytes() for i, j in zip(begins.tolist(), ends.tolist())], pa.binary()),
                ],
                names=["doc_id", "line", "quality", "features"],
            )


def train_line_field(
    docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS, chains: int = LABELLED_CHAINS
) -> LineField | None:
    """A field from at most ``labelled_docs`` labelled documents and ``chains``
    runs of their lines, both chosen by hash. Tasks measure the texts; only the
    features of the lines reach the driver. None if they do not show both good
    and bad documents; then the plain rules decide alone."""
    some = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_docs)
    texts = docs.select("doc_id", "text").join(some, "doc_id").select("text", F.col("doc_id").cast("long"), "quality")
    rows = texts.mapInArrow(_chain_rows, "doc_id long, line long, quality long, features binary")
    found = rows.orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line", "features").limit(chains).collect()
    if len({row.quality > 0 for row in found}) < 2:
        return None
    features = [np.frombuffer(row.features, "<f4").reshape(-1, FEATURES) for row in found]
    sizes = [len(lines) for lines in features]
    content = np.repeat([row.quality > 0 for row in found], sizes)
    return fit(np.concatenate(features).astype(np.float64), np.repeat(np.arange(len(found)), sizes), content)


def quality_report(docs: DataFrame, field: LineField | None) -> DataFrame:
    """One row per row of ``docs`` with its counts and verdict. A null text
    counts as a text without words and fails the plain rules. Repeated rows
    get equal verdicts; columns other than doc_id and text are not read."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_slices(batch, "text"):
                found = judge(piece.column(1), field)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), *(pa.array(found[name]) for name in names)], names=["doc_id", *names]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(report, f"doc_id long, {MEASURES}")


def keep_good_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_slices(batch, "text"):
                yield piece.filter(pa.array(judge(piece.column("text"), field)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    docs = stored_table(spark, folder, "documents")
    return quality_report(docs, train_line_field(docs, stored_table(spark, folder, "labels")))
