"""The tree of shared beginnings of conversations.

Serving and training systems store what conversations have in common once. The
tree shows what that saves: each node is a distinct sequence of first turns,
with the conversations that begin with it.

A turn becomes a 16-byte number, the digest of its role and text, and a
conversation the row of its turns' numbers. Equal conversations are one key.
The sorted keys are cut into ranges, and a task builds an adaptive radix tree
of each. A tree branches at single bytes, but only its depths at whole turns
are nodes of the result. Nodes that lie in several ranges are added up; each
range knows the keys just before and after it, so that nothing counts twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.radix_tree import RadixTree, common_length
from thermolake.llm.tables import written
from thermolake.operators.joins import salted_join

TURN_BYTES = 16
TASK_TURNS = 50_000

_BLOCK_IDS = 8192
_WORD = r"[^\x20\x09-\x0D]+"
_NO_IDS = hashlib.sha256(b"").hexdigest()
_SEQUENCE = "key binary, words array<int>, conv_id long, n_convs long, ends_sha256 string"
_FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _keyed_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, key (the numbers of its turns in a row) and words of each turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    number = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", number.alias("number"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).alias("turn"))
        rows = rows.unionByName(known)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.number", "")).alias("key"), F.col("turns.words").alias("words"))


def _distinct_sequences(keyed: DataFrame) -> DataFrame:
    """One row for each distinct key, with the smallest id, the number and a
    hash of all ids of its conversations. The ids come in blocks, in order, so
    a sequence that very many conversations share is hashed piece by piece."""
    blocks = keyed.groupBy(F.md5("key").alias("same"), F.floor(F.col("conv_id") / _BLOCK_IDS).alias("block")).agg(
        F.first("key").alias("key"), F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    blocks = blocks.select("same", "block", "key", "words", F.col("ids")[0].alias("first"), F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, found, digest = None, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["same"] == same:
                    found["n_convs"] += row["n"]
                    digest.update(b"," + row["ids"].encode())
                    continue
                if found:
                    done.append(found | {"ends_sha256": digest.hexdigest()})
                same, digest = row["same"], hashlib.sha256(row["ids"].encode())
                found = {"key": row["key"], "words": row["words"], "conv_id": row["first"], "n_convs": row["n"]}
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if found:
            yield pa.RecordBatch.from_pylist([found | {"ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("key", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    return blocks.repartition("same").sortWithinPartitions("same", "block").mapInArrow(join, _SEQUENCE)


@dataclass
class _Range:
    """The sequences of one range of keys, and its neighbours' nearest keys."""

    before: bytes | None = None
    after: bytes | None = None
    tree: RadixTree = field(default_factory=RadixTree)
    rows: list[dict] = field(default_factory=list)

    def add(self, row: dict) -> None:
        if row["fence"] and not self.rows:
            self.before = row["key"]
        elif row["fence"]:
            self.after = row["key"]
        else:
            self.tree.add(row["key"])
            self.rows.append(row)

    def _nodes(self) -> Iterator[tuple[int, int, int, int | None]]:
        """The depth in turns, the parent's place in this order, a sequence
        through the node, and the sequence that ends there."""
        waiting = [(self.tree.root, -1, -1)]
        made = 0
        while waiting:
            node, begin, parent = waiting.pop()
            end = begin + 1 + len(node.path)
            depths = range(begin // TURN_BYTES + 1, end // TURN_BYTES + 1)
            for depth in depths:
                yield depth, parent, node.sample, node.item if depth * TURN_BYTES == end else None
                parent, made = made, made + 1
            waiting += [(child, end, parent) for child in node.children()]

    def figures(self) -> list[dict]:
        """The nodes of this range. A node that another range has too carries
        the digest of its turns, and its figures are this range's share."""
        last = len(self.rows) - 1
        ends = self.rows[0]["key"], self.rows[last]["key"]
        shared = [common_length(key, fence) // TURN_BYTES if fence is not None else -1 for key, fence in zip(ends, (self.before, self.after))]
        names = [_digests(key, depth) for key, depth in zip(ends, shared)]
        nodes = []
        for depth, parent, sample, item in self._nodes():
            row = self.rows[item] if item is not None else None
            nodes.append({
                "depth": depth, "parent": parent, "words": self.rows[sample]["words"][depth - 1] if depth else 0,
                "conv_id": row["conv_id"] if row else None, "n_convs": row["n_convs"] if row else 0, "ends_sha256": row["ends_sha256"] if row else _NO_IDS,
                "first": item == 0, "last": item == last, "inner": False, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
            })
        for node in reversed(nodes):
            seen = node["first"] and node["depth"] <= shared[0]
            goes_on = node["last"] and node["depth"] <= shared[1]
            node["node"] = names[0][node["depth"]] if seen else names[1][node["depth"]] if goes_on else None
            node["n_leaves"] += not node["inner"] and not goes_on
            node["saved_tokens"] += node["words"] * (node["n_convs"] - (not seen))
            if node["parent"] < 0:
                continue
            above = nodes[node["parent"]]
            above["inner"] = True
            above["n_children"] += not seen
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
            for name in ("first", "last"):
                above[name] |= node[name]
        for node in nodes:
            above = nodes[node["parent"]] if node["parent"] >= 0 else {"node": None, "conv_id": None}
            node["above"] = above["node"]
            node["parent_conv_id"] = None if above["node"] else above["conv_id"]
        return nodes


def _digests(key: bytes, turns: int) -> list[str]:
    """Names for the first 0, 1, ... ``turns`` turns of a key."""
    digest = hashlib.md5()
    names = [digest.hexdigest()] if turns >= 0 else []
    for at in range(0, turns * TURN_BYTES, TURN_BYTES):
        digest.update(key[at : at + TURN_BYTES])
        names.append(digest.hexdigest())
    return names


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (conv_id,
    turn, role, text), from the empty one at depth 0.

    conv_id is the smallest id of the n_convs conversations that begin with the
    sequence, parent_conv_id that of the sequence without its last turn;
    n_children counts the sequences one turn longer and n_leaves those below
    (itself included) that no conversation continues. saved_tokens is the
    number of words that need not be stored again, here and below: each node's
    words times the conversations beyond its first. ends_sha256 is the SHA-256
    hash of the ids, rising and joined by commas, of the conversations that end
    here.

    Turns are ordered by ``turn``, null first; turns with equal numbers by a
    digest of role and text. Null role or text count as empty, repeated rows as
    repeated turns, and rows without conv_id are left out. ``conversations``
    (conv_id) adds conversations that may have no turns. Without any
    conversation there is no row. Other columns are ignored.

    A conversation's turn numbers (16 bytes each, never its texts) must fit a
    task's memory."""
    sequences = written(_distinct_sequences(_keyed_conversations(turns, conversations)), "turn-sequences")
    total = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(1, -(-total // task_turns))
    ranged = sequences.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id())
    ranged = written(ranged.withColumn("fence", F.lit(False)), "sequence-ranges")

    edges = ranged.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    by_range = Window.orderBy("range")
    edges = edges.select("range", F.array(F.lag("high").over(by_range), F.lead("low").over(by_range)).alias("keys"))
    fences = edges.select("range", F.explode("keys").alias("key")).where("key IS NOT NULL").withColumn("fence", F.lit(True))
    fenced = ranged.unionByName(fences, allowMissingColumns=True).repartition(ranges, "range").sortWithinPartitions("range", "key")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found = None, _Range()
        for batch in batches:
            for row in batch.to_pylist():
                if row["range"] != at:
                    if found.rows:
                        yield pa.RecordBatch.from_pylist(found.figures(), schema)
                    at, found = row["range"], _Range()
                found.add(row)
        if found.rows:
            yield pa.RecordBatch.from_pylist(found.figures(), schema)

    texts, whole = ("node", "above", "ends_sha256"), ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    schema = pa.schema([(name, pa.int64()) for name in whole] + [(name, pa.string()) for name in texts])
    parts = written(fenced.mapInArrow(build, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, node string, above string, ends_sha256 string"), "trie-parts")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256")
    spread = written(parts.where("node IS NOT NULL").groupBy("node", "above", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, ends), "spread-nodes")
    parents = spread.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    columns = [c.split()[0] for c in _FIGURES.split(", ")]
    inside = parts.where("node IS NULL AND above IS NULL").select(columns)
    under_spread = salted_join(parts.where("node IS NULL AND above IS NOT NULL").drop("parent_conv_id"), parents, "above", "conv_id")
    return inside.union(under_spread.select(columns)).union(spread.join(parents, "above", "left").select(columns))
