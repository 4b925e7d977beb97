import hashlib
import random
import re

from thermolake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def table(spark, conversations):
    rows = [(c, k, role, text, "k", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), sum(len(n) == len(node) + 1 for n in below), leaves, saved, digest))
    return sorted(rows, key=str)


def as_rows(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_equals_a_trie_of_all_prefixes(spark):
    """The conversations are made up."""
    rng = random.Random(6)
    turns = [("user", "a b"), ("user", "a  b\tc"), ("assistant", "a b"), ("", ""), ("user", "é ü x"), ("use", "ra b")]
    conversations = {c * 7 - 300: [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 4, 9]))] for c in range(160)}
    conversations |= {c: [turns[0], turns[1]] for c in range(9000, 9090)}
    conversations |= {c + 99_000: [turns[2]] * 40 for c in range(2)} | {5_000_000: [turns[2]] * 41, 17_000: [turns[0]], 17_001: []}
    df, ids = table(spark, conversations), spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_trie(conversations)
    for task_turns in (100_000, 60, 1):
        assert as_rows(conversation_trie(df, ids, task_turns)) == want


def test_odd_rows(spark):
    """The turns are made up."""
    rows = [(1, 1, None, "b"), (1, None, "x", None), (2, 5, "", "b"), (2, -3, "x", ""), (None, 1, "x", "y"), (3, 1, "x", ""), (3, 1, "x", "")]
    df = spark.createDataFrame([(*r, "k", 0) for r in rows], SCHEMA)
    same = {1: [("x", ""), ("", "b")], 2: [("x", ""), ("", "b")], 3: [("x", ""), ("x", "")]}
    assert as_rows(conversation_trie(df)) == plain_trie(same)
    assert conversation_trie(df.limit(0)).count() == 0
    assert conversation_trie(df.where("conv_id IS NULL")).count() == 0
