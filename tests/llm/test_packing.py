import os
import random
import zlib

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, words
from tokenizers import Tokenizer

from thermolake.llm.packing import END_OF_TEXT, TokenBytes, packed_documents, sum_of_squares_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer_file():
    plain = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = TokenBytes(file.read())
    rng = random.Random(1)
    for _ in range(400):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "a", "don't", "Zug", "é", "12", "!", " ", "<|endoftext|>"]) for _ in range(12))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    anything = [chr(c) for c in (*range(0x250), *range(0x600, 0x700), 0x2003, 0x3000, 0x3042, 0x4E2D, 0xFEFF, 0x1F600, 0x0301, 0x200D)]
    for _ in range(2000):
        text = "".join(rng.choices(anything, k=30))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    for token in plain.get_vocab():
        assert encoder.encode(token) == np.array(plain.encode(token, add_special_tokens=False).ids, "<u4").tobytes(), repr(token)


def test_every_token_has_one_place(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.choice([3, 40, 300, 900]))) for _ in range(60)] + ODD_TEXTS
    rows = packed_documents(documents(spark, texts, {"piece": "1", "length": "'x'"}), VOCABULARY, 128).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for number, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
        pieces = sorted(by_doc[number], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 128)))
        assert all(p.length == 128 for p in pieces[1:]) and sum(p.length for p in pieces) == len(ids)
        for p in pieces:
            part = np.array(ids[p.start : p.start + p.length], "<u4")
            assert zlib.crc32(part.tobytes()) == p.ids_crc32
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(by_sequence) <= 1.01 * sum(r.length for r in rows) / 128 + 1


def test_repeated_rows_and_no_rows(spark):
    assert packed_documents(documents(spark, [(1, "a b"), (1, "a b")]), VOCABULARY).count() == 2
    assert packed_documents(documents(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("capacity", [7, 1024])
def test_packing_wastes_little(capacity):
    lengths = np.random.default_rng(3).integers(1, capacity + 1, 3000)
    sequence, _ = sum_of_squares_packing(lengths, capacity)
    assert np.bincount(sequence, lengths).max() <= capacity
    assert len(set(sequence.tolist())) <= 1.02 * lengths.sum() / capacity + 1
