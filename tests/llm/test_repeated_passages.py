import random
from collections import Counter

import numpy as np
from rows import ODD_TEXTS, documents, words

from thermolake.llm import repeated_passages
from thermolake.llm.repeated_passages import LENGTH, cut_repeated_passages
from thermolake.llm.suffix_array import common_prefixes, suffix_array


def plain_cut(texts):
    data = [(text or "").encode() for text in texts]
    starts = Counter(one[k : k + LENGTH] for one in data for k in range(len(one) - LENGTH + 1))
    out = []
    for one in data:
        gone = np.zeros(len(one) + 1, bool)
        for k in range(len(one) - LENGTH + 1):
            if starts[one[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = True
        kept = bytes(b for b, cut in zip(one, gone) if not cut)
        out.append((len(one), len(one) - len(kept), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


def test_suffixes_are_sorted():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(50))]
        order = suffix_array(np.array(text, np.int64)).tolist()
        assert order == sorted(range(len(text)), key=lambda k: text[k:])
        shared = common_prefixes(np.array(text, np.int64), np.array(order, np.int64))
        for a, b in zip(order, order[1:]):
            assert text[a : a + shared[b]] == text[b : b + shared[b]]
            assert text[a + shared[b] :][:1] != text[b + shared[b] :][:1]


def passages(rng):
    shared = [" ".join(words(rng, 90)) for _ in range(5)]
    texts = [t for t in ODD_TEXTS if len(t or "") < 20_000]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(150)
            parts += [" ".join(words(rng, rng.randrange(40))), passage[cut : cut + rng.choice([198, 199, 200, 201, 400])]]
        texts.append("".join(parts))
    return texts


def check(spark, texts):
    docs = documents(spark, texts, {"text_key": "1", "start": "2", "id": "3", "spans": "'s'"})
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_passages(docs).collect()}
    assert [got[k] for k in range(len(texts))] == plain_cut(texts)


def test_agrees_with_comparing_all_windows(spark):
    check(spark, passages(random.Random(5)))


def test_anchors_with_many_regions(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", 3)
    check(spark, passages(random.Random(6)))


def test_one_passage_in_many_texts_is_not_compared_window_by_window(spark, monkeypatch):
    """Two texts in three hold the whole passage, the others parts of it."""
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", 3)
    kept, rows = repeated_passages.written, Counter()

    def counted(df, purpose):
        stored = kept(df, purpose)
        rows[purpose] = max(rows[purpose], stored.count())
        return stored

    monkeypatch.setattr(repeated_passages, "written", counted)
    rng = random.Random(8)
    passage = " ".join(words(rng, 90))
    inside = lambda k: passage if k % 3 else passage[k : 250 + k]
    texts = [" ".join(words(rng, 40)) + inside(k) + " ".join(words(rng, 40)) for k in range(60)]
    check(spark, texts)
    assert 0 < rows["window-blocks"] <= 6 * rows["passage-texts"]


def test_odd_rows(spark):
    text = " ".join(str(k) for k in range(200))
    docs = documents(spark, [(1, text), (1, text), (None, text[:250]), (None, None), (2, "short")])
    found = sorted((r.n_bytes, r.n_removed) for r in cut_repeated_passages(docs).collect())
    assert found == [(0, 0), (5, 0), (250, 250), (len(text), len(text)), (len(text), len(text))]
    assert cut_repeated_passages(docs.limit(0)).count() == 0
