import random

import numpy as np
import pyarrow as pa
from rows import ODD_TEXTS, documents

from thermolake.llm.pseudo_likelihood import (
    _unpacked,
    count_words,
    log_probabilities,
    numbered_words,
    scored,
    starting_weights,
    train,
    vocabulary,
)


def test_probabilities_of_all_words_add_up_to_one():
    known = vocabulary(np.arange(1000) * 7, np.arange(1000) % 90 + 2, 50, 50)
    net = _unpacked(starting_weights(known.choices), known.choices)
    context = np.tile([3, known.choices**2, 7, 9], (1001, 1))
    found = np.exp(log_probabilities(net, known, np.arange(1001), context))
    assert abs(found[0] * 51 + found[1:].sum() - 1) < 1e-4


def test_context_stays_inside_a_text(spark):
    texts = ["a b c", None, "d"]
    known = count_words(documents(spark, texts * 2))
    words, context, firsts = numbered_words(pa.array(texts), known)
    assert sorted(words.tolist()) == [1, 2, 3, 4]
    a, b, c, _ = known.inputs(words).tolist()
    end = known.choices**2
    assert context.tolist() == [[end, end, b, c], [end, a, c, end], [a, b, end, end], [end] * 4]
    assert firsts.tolist() == [0, 3, 3, 4]


def test_vocabulary_grows_with_the_texts_and_rare_words_score_low(spark):
    often = [f"word{k}" for k in range(3000)]
    # Made-up garbage words that occur once each.
    texts = [" ".join(often)] * 3 + [" ".join(f"x{k}q" for k in range(5000))]
    docs = documents(spark, texts)
    known = count_words(docs)
    assert len(set(known.numbers.tolist())) == 3000 and known.n_unlisted == 5001
    found = {r.doc_id: r.mean_log_prob for r in scored(docs, known, starting_weights(known.choices)).collect()}
    assert found[0] > found[3] + 0.5


def sentences(rng, n):
    parts = [["the", "a"], ["old", "red", "small"], ["ship", "house", "river"], ["is", "was"], ["quiet", "far", "near"]]
    return [rng.choice(part) for _ in range(n) for part in parts]


def test_held_out_prose_scores_above_the_same_words_shuffled(spark):
    rng = random.Random(8)
    docs = documents(spark, [" ".join(sentences(rng, 40)) for _ in range(400)])
    known = count_words(docs)
    values = train(docs, known)
    prose = [sentences(rng, 20) for _ in range(20)]
    texts = [" ".join(one) for one in prose] + [" ".join(rng.sample(one, len(one))) for one in prose]
    found = {r.doc_id: r.mean_log_prob for r in scored(documents(spark, texts), known, values).collect()}
    assert all(found[k] > found[k + 20] + 0.5 for k in range(20))


def test_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, (None, "a b")], {"n_words": "1", "log_prob": "'x'"})
    known = count_words(docs)
    rows = scored(docs, known, train(docs, known)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all((r.mean_log_prob is None) == (r.n_words == 0) for r in rows)
    none = count_words(docs.limit(0))
    assert scored(docs.limit(0), none, train(docs.limit(0), none)).count() == 0
