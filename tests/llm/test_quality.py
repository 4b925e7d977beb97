import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from rows import ODD_TEXTS, documents, words

from thermolake.llm.quality import LineField, judge, keep_good_documents, quality_report, train_line_field, viterbi


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(found) < 20 or 100 * len(covered) > 30 * len(found),
    }


def test_counts_match_a_plain_count():
    rng = random.Random(4)
    phrase = words(rng, 12)
    texts = list(ODD_TEXTS)
    for _ in range(80):
        parts = [rng.choice([*phrase, "\n", "\n", "#", "a|b", " "]) for _ in range(rng.choice([5, 60]))]
        texts.append(rng.choice([" ", "  ", "\t"]).join(parts + phrase * rng.randrange(3)))
    found = judge(pa.array(texts, pa.string()), None)
    for k, text in enumerate(texts):
        assert {name: found[name][k] for name in plain_counts(text)} == plain_counts(text), repr(text)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(5)
    for _ in range(50):
        field = LineField(np.zeros(1), rng.normal(size=(2, 2)))
        owner = np.sort(rng.integers(0, 4, 9))
        scores = rng.normal(size=9)
        found = viterbi(field, scores, owner)
        for one in set(owner.tolist()):
            mine = scores[owner == one]
            value = lambda y, s=mine: s @ np.array(y) + sum(field.change[a, b] for a, b in zip(y, y[1:]))
            best = max(product((0, 1), repeat=len(mine)), key=value)
            assert tuple(found[owner == one].astype(int)) == best


def _labelled(spark, first=0):
    rng = random.Random(6 + first)
    texts, labels = [], []
    for k in range(80):
        good = k % 4 > 0
        lines = [" ".join(words(rng, 12, 3000)) for _ in range(4)]
        texts.append((first + k, "\n".join(line + "." if good else "*** " + " ||| ".join(line.upper().split()) for line in lines)))
        labels.append((first + k, int(good)))
    return documents(spark, texts, {"kept": "0", "label": "1"}), spark.createDataFrame(labels, "doc_id long, quality int")


def test_field_tells_content_from_boilerplate_it_has_not_seen(spark):
    field = train_line_field(*_labelled(spark))
    docs, labels = _labelled(spark, 1000)
    wrong = quality_report(docs, field).join(labels, "doc_id").where("kept <> (quality = 1)").count()
    assert wrong <= 2
    kept = keep_good_documents(docs, field)
    assert kept.columns == docs.columns and 58 <= kept.count() <= 62


def test_odd_tables(spark):
    docs, labels = documents(spark, ODD_TEXTS), _labelled(spark)[1]
    assert train_line_field(docs, labels.limit(0)) is None
    assert train_line_field(docs.limit(0), labels) is None
    assert quality_report(docs, None).count() == len(ODD_TEXTS)
    assert quality_report(docs.limit(0), None).count() == 0
