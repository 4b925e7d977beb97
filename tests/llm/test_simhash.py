import random

import xxhash
from rows import ODD_TEXTS, documents, words

from thermolake.llm.components import connected_components
from thermolake.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicates


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = list(nodes)
    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_fingerprint_of_known_shingles():
    one = xxhash.xxh64_intdigest("a b c".encode(), 42)
    assert fingerprint("A b\tC") % 2**64 == one
    assert fingerprint("a b c a b c a b") % 2**64 != one
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("É b") % 2**64 == xxhash.xxh64_intdigest("É b".encode(), 42)


def test_links_join_what_is_close(spark):
    rng = random.Random(10)
    prints = set()
    for size in (1, 2, 5, 40, 300):
        centre = rng.getrandbits(64)
        for _ in range(size):
            value = centre
            for _ in range(rng.randrange(6)):
                value ^= 1 << rng.randrange(64 if size < 40 else 12)
            prints.add(value)
    want = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    for part in (2000, 30):
        roots = {r.node % 2**64: r.root for r in connected_components(close_links(rows, 3, part)).collect()}
        got = {p: roots.get(p, p) for p in prints}
        groups = lambda labels: {frozenset(p for p in prints if labels[p] == x) for x in labels.values()}
        assert groups(got) == groups(want)


def test_documents_join_their_copies(spark):
    rng = random.Random(11)
    base = words(rng, 400, 5000)
    edited = [*base[:200], "changed", *base[201:]]
    texts = [" ".join(words(rng, 200, 5000)), " ".join(base), " ".join(edited), " ".join(base).upper(), *ODD_TEXTS]
    docs = documents(spark, texts, {"id": "7", "root": "'r'", "text_key": "1"})
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {k: fingerprint(t) % 2**64 for k, t in enumerate(texts)}
    want = plain_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r.component_id for k, r in rows.items()} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, [(5, "a b c d"), (5, "a b c d"), (5, "other words here now"), (None, "a b c d"), (None, "no id at all"), (None, "no id at all")])
    assert near_duplicates(docs).count() == 6
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == ["a b c d", "no id at all", "other words here now"]
    assert near_duplicates(docs.limit(0)).count() == 0 == drop_near_duplicates(docs.limit(0)).count()


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 101L"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len({roots[k] for k in range(61)}) == 1 and roots[100] == roots[101] != roots[0]
