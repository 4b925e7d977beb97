import math
import random

from thermolake.llm.exact_search import highest_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string, tile int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "s", 0) for i, v in vectors], SCHEMA)


def brute_force(vectors, asked, best):
    whole = {i: [math.floor(256 * c) for c in v] for i, v in vectors}
    rows = []
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        rows += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:best])]
    return sorted(rows)


def as_rows(found):
    return sorted(tuple(r) for r in found.collect())


def test_equals_brute_force_with_ties_and_copies(spark):
    rng = random.Random(3)
    few = [[rng.randrange(-8, 9) / 8 for _ in range(6)] for _ in range(12)]
    vectors = [(i - 40, rng.choice(few) if i % 3 else [rng.randrange(-80, 81) / 64 for _ in range(6)]) for i in range(700)]
    df = table(spark, vectors)
    asked = [i for i, _ in vectors if i % 50 == 0]
    for best in (1, 5, 300):
        got = highest_products(df, df.where("vec_id % 50 = 0"), best)
        assert as_rows(got) == brute_force(vectors, asked, best)


def test_wide_scores_need_whole_numbers(spark):
    rng = random.Random(4)
    vectors = [(i, [float(rng.randrange(-(2**21), 2**21)) for _ in range(3)]) for i in range(60)]
    df = table(spark, vectors)
    assert as_rows(highest_products(df, df.where("vec_id < 9"))) == brute_force(vectors, range(9), 5)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (7, [0.5, 0.5]), (8, [-1.0, 0.1])]
    odd = [(1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0]), (6, []), (9, [3e38, 1.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    df = table(spark, good + odd)
    assert as_rows(highest_products(df, df)) == brute_force(good, [0, 7, 8], 5)
    assert highest_products(df, df.where("vec_id = 1")).count() == 0
    assert highest_products(df.limit(0), df).count() == 0
    one = df.where("vec_id = 7")
    assert highest_products(one, one).count() == 0
