import random

from rows import ODD_TEXTS, documents

from thermolake.llm.language_id import UNKNOWN, held_out, identified, train

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": "the ing and ion", "bb": "der sch ung ein", "cc": "éau que les è"}


def _rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        lang = rng.choice(list(SYLLABLES))
        rows.append((k, "".join(rng.choice(SYLLABLES[lang].split() + [" "]) for _ in range(rng.choice([8, 80]))), lang))
    return rows


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(_rows(7, 400), "doc_id long, text string, lang string")
    model = train(docs.where(~held_out()))
    assert model.languages == sorted(SYLLABLES)
    tested = docs.where(held_out())
    right = identified(tested, model).join(tested, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.97 * tested.count() > 50


def test_texts_without_letters_are_unknown(spark):
    model = train(spark.createDataFrame(_rows(8, 50), "doc_id long, text string, lang string"))
    rows = {r.doc_id: r for r in identified(documents(spark, [*ODD_TEXTS, "12 + 3 = 15", "\U00010400"], {"score": "1"}), model).collect()}
    assert len(rows) == len(ODD_TEXTS) + 2
    unknown = {k for k, r in rows.items() if r.lang_pred == UNKNOWN}
    assert unknown == {0, 1, 2, 5, 9, 10}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_without_training_rows_all_is_unknown(spark):
    docs = documents(spark, ["some text"])
    model = train(docs)
    assert [r.lang_pred for r in identified(docs, model).collect()] == [UNKNOWN]
    assert identified(docs.limit(0), model).count() == 0
