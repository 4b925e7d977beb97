"""Best-fit packing of tokenised documents into training sequences.

Texts are tokenised in Spark tasks, and only documents longer than a sequence
are cut. What is then packed is one small row per piece. The packing keeps
the number of open sequences per remaining gap and puts each piece where the
sum of the squared counts becomes smallest, which keeps gaps of all sizes
ready for later pieces.

Pieces are packed in groups of a bounded size, so the work spreads over the
cluster; each group can leave at most a few sequences partly filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table, written

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
PIECES_PER_GROUP = 60_000

PIECES = "piece int, start long, length long, ids_crc32 long"

# How a byte-level vocabulary of this kind splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_letter() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: visible
    characters for themselves, the others for the letters from 256 on."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenBytes:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    The vocabulary is that of a tokenizers file; its merges are applied by
    tiktoken, which gives the same ids in a quarter of the time. Only texts that
    contain the name of a special token go through the tokenizers library."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        letters = _bytes_by_letter()
        ids = {token: number for token, number in self._tokenizer.get_vocab().items() if token not in self._specials}
        ranks = {bytes(letters[letter] for letter in token): number for token, number in ids.items()}
        self._merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self._specials):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self._merges.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TokenBytes:
    return TokenBytes(vocabulary)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each row's text: its doc_id, number, place, length
    and the CRC-32 of its ids. Every document ends with the end-of-text id, so
    a null or empty text gives one piece of one token. A document longer than
    ``capacity`` is cut so that only its first piece may be shorter. Repeated
    rows give repeated pieces. Other columns of ``docs`` are not read."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                begin = 0
                for piece in range(-(-total // capacity)):
                    stop = total - (-(-total // capacity) - 1 - piece) * capacity
                    rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(ids[4 * begin : 4 * stop])))
                    begin = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE_TYPES)], names=_PIECE_NAMES
            ) if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(_PIECE_NAMES, _PIECE_TYPES))))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, f"doc_id long, {PIECES}")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest pieces placed first.

    Moving a sequence from gap g to gap g - s changes the sum of squared
    counts by 2 * (count[g - s] - count[g]) + 2; a new sequence only adds at
    its gap, and a full one leaves the counts. Ties go to the smallest gap."""
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        change = 2 * (count[: capacity - size + 1] - count[size:]) + 2
        change[0] -= 1
        # The offline order lets a new sequence wait until no open one fits.
        change[count[size:] == 0] = np.iinfo(np.int64).max
        at = int(np.argmin(change))
        if count[at + size]:
            gap = at + size
            number = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_at[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with the sequence_id and the offset of each. Sequence numbers
    are unique over all groups. An empty table gives an empty result."""
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        sequence, offset = sum_of_squares_packing(rows.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 40
        rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from rows.to_batches()

    spread = F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id())
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    return pieces.repartition(groups, spread).mapInArrow(pack, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a packed sequence."""
    return pack_pieces(written(tokenised_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)


def pack_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All stored documents in sequences of at most 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(stored_table(spark, folder, "documents"), path)
