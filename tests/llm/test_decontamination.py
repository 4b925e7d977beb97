import hashlib
import random
import re

from rows import ODD_TEXTS, documents, words

from thermolake.llm.decontamination import contamination, drop_contaminated


def plain_words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def plain_verdict(text, items):
    found, hit, listed = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(13, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
        for k in range(len(found) - size + 1):
            if tuple(found[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                listed.add(item_id)
    ids = ",".join(sorted(map(str, listed)))
    return len(found), len(hit), len(listed), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(found)


def test_agrees_with_a_plain_search(spark):
    rng = random.Random(12)
    items = [(k, " ".join(words(rng, rng.choice([12, 13, 14, 40]), 60))) for k in range(20)]
    items += [(30, "Two words"), (31, "Élan"), (32, ""), (33, None), (34, items[0][1]), (35, "é " * 15)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        text = words(rng, rng.choice([5, 50, 400]), 60)
        for _ in range(rng.randrange(3)):
            item = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(5)
            at = rng.randrange(len(text) + 1)
            text[at:at] = item[cut:] if rng.random() < 0.5 else item[: len(item) - cut]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text).title())
    texts += ["é " * 40, "two  WORDS"]
    docs = documents(spark, [*texts, texts[12]], {"found": "1", "key": "2", "words": "'w'"})
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row)[1:] == plain_verdict([*texts, texts[12]][row.doc_id], items)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.contaminated}


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["some words"]), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination(docs, benchmark.limit(0)).first().n_hit == 0
    assert contamination(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
