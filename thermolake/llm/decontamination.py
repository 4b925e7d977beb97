"""Benchmark decontamination: which documents hold passages of test items.

A document word is hit if it lies in an occurrence of a window of 13
consecutive item words. Searching goes by prefix filter: a window can only
occur where its rarest shingle occurs, so each item is known by the rarest
shingle of each of its windows, counted over all documents, and a document is
looked at only where it holds one of those. The place of the shingle in the
item tells where the item would have to begin; there, window by window, item
and document are compared exactly.

Everything runs on built-in expressions. Only ids, places and hashes are
shuffled; texts are fetched for the documents that are worth comparing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table, written

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least one in so many of its words is hit.
ONE_HIT_IN = 20

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: ASCII letters and digits and all characters beyond
    ASCII, with A to Z in lower case. A null text has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), _NO_WORD)
    return F.array_remove(parts, "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    run = lambda at: F.xxhash64(F.lit(size), *(F.get(words, at + k) for k in range(size)))
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run))


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """Items with a word: their words, and how long a window and a shingle are."""
    items = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("item_words")).distinct()
    return items.where(F.size("item_words") > 0).select(
        F.xxhash64("item_id", "item_words").alias("item"),
        "item_id",
        "item_words",
        F.least(F.lit(window), F.size("item_words")).alias("window"),
        F.least(F.lit(SHINGLE_WORDS), F.size("item_words")).alias("size"),
    )


def _shingle_places(table: DataFrame, words: str, sizes: list[int], *keep: str) -> DataFrame:
    """A row for each shingle of each row of ``table``: its hash and its place."""
    parts = [table.select(*keep, F.posexplode(_shingles(F.col(words), size)).alias("place", "shingle")) for size in sizes]
    return reduce(DataFrame.union, parts)


def rarest_shingles(docs: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """For each item, the rarest shingle of each of its windows and its place
    in the item. Ties go to the smaller hash."""
    parts = [
        items.where(F.col("size") == size).select("item", "window", F.posexplode(_shingles(F.col("item_words"), size)).alias("place", "shingle"), F.lit(size).alias("size"))
        for size in sizes
    ]
    places = written(reduce(DataFrame.union, parts), "item-shingles")
    words = docs.select(words_of(F.col("text")).alias("words"))
    found = _shingle_places(words, "words", sizes).join(places.select("shingle").distinct(), "shingle")
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "shingle", "left").select(
        "item", "window", "size", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place").alias("at")
    )
    # A shingle lies in the windows that begin up to window - size words before it.
    begins = F.sequence(F.greatest(F.lit(0), F.col("at.place") + F.col("size") - F.col("window")), F.col("at.place"))
    last = F.max("at.place").alias("last")
    ends = ranked.groupBy("item").agg(last)
    windows = ranked.join(ends, "item").select("item", "at", F.explode(begins).alias("begin"), (F.col("last") + F.col("size") - F.col("window")).alias("last_begin"))
    rarest = windows.where("begin <= last_begin").groupBy("item", "begin").agg(F.min("at").alias("at"))
    return rarest.where("at.n > 0").select("item", "at.shingle", "at.place").distinct()


def _hits(rows: DataFrame, begins: DataFrame, items: DataFrame) -> DataFrame:
    """For each document (hit_id, hit_key) with a window of an item: the places
    of its hit words and the ids of the items. ``begins`` says where an item
    would have to begin in a document; each such place is compared by itself,
    with only the words that the item would cover."""
    sized = begins.join(items.select("item", F.size("item_words").alias("length")), "item")
    tries = sized.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("item", "begin", "length")).alias("tries"))
    tries = written(tries.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "tries"), "documents-to-compare")
    same_text = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    texts = rows.join(tries.select("hit_id", "hit_key"), same_text, "left_semi").dropDuplicates(["doc_id", "text_key"])
    one = texts.join(tries, same_text).select("hit_id", "hit_key", "words", F.explode("tries").alias("t"))
    first = F.greatest(F.lit(0), F.col("t.begin"))
    part = F.slice("words", first + 1, F.greatest(F.lit(0), F.col("t.begin") + F.col("t.length") - first))
    pairs = one.select("hit_id", "hit_key", "t.item", first.alias("at"), (first - F.col("t.begin")).alias("skip"), part.alias("part")).join(items, "item")

    last = F.size("part") - F.col("window")
    equal = lambda k: F.slice("part", k + 1, F.col("window")) == F.slice("item_words", F.col("skip") + k + 1, F.col("window"))
    windows = F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), equal))
    hit = pairs.select("*", windows.alias("windows")).where(F.size("windows") > 0)
    covered = F.transform("windows", lambda k: F.sequence(F.col("at") + k, F.col("at") + k + F.col("window") - 1))
    hit = hit.select("hit_id", "hit_key", "item_id", F.array_distinct(F.flatten(covered)).alias("places"))
    return hit.groupBy("hit_id", "hit_key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.collect_set("item_id").alias("item_ids"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted ids of the
    items with a window in the document, joined by commas) and contaminated,
    one row per row of ``docs``. An item shorter than a window, but not empty,
    is one window. A null or empty text has no words and no hits. Repeated
    items count once; an item without id hits, but is not listed."""
    items = written(_items(benchmark, window), "benchmark-items")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    counted = rows.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    if sizes:
        keys = written(rarest_shingles(docs, items, sizes), "rarest-shingles")
        shingle_place = keys.select("shingle", "item", F.col("place").alias("item_place"))
        places = _shingle_places(rows, "words", sizes, "doc_id", "text_key").join(shingle_place, "shingle")
        begins = places.select("doc_id", "text_key", "item", (F.col("place") - F.col("item_place")).alias("begin")).distinct()
        hits = _hits(rows, written(begins, "alignments"), items)
        out = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    else:
        out = counted.select("*", F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("item_ids"))
    listed = F.array_sort(F.coalesce("item_ids", F.array().cast("array<string>")))
    out = out.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
    )
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_HIT_IN * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.
    The verdict hangs on the text alone, so equal texts go or stay together."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    bad = contamination(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_text")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_text"))
    return rows.join(written(bad, "contaminated"), F.col("own_text") == F.col("bad_text"), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document is text of the stored benchmark."""
    return contamination(stored_table(spark, folder, "documents"), stored_table(spark, folder, "benchmark"))
