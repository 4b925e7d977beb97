"""URL filters: many wildcard rules matched at once by a bit-parallel automaton.

Each rule is a glob over the canonical form of a URL. The characters of all
rules lie side by side in the bits of a few machine words; one shift and a few
masks move every rule one character ahead, for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table
from thermolake.llm.textbytes import flat, in_slices

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """Holds for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}#{self.path}*"


SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# What no site rule covers is blocked if one of these globs fits: no host,
# hosts of gambling and adult spam, and files that hold no text.
BLOCKED_GLOBS = (
    ".#*",
    "*casino*#*",
    "*poker*#*",
    "*porn*#*",
    "*viagra*#*",
    "*adult-*#*",
    "*-bets.*#*",
    "*#*.exe",
    "*#*.zip",
    "*#*/wp-admin/*",
)


class GlobAutomaton:
    """Shift-And over all ``globs``; ``*`` stands for any characters, also none.

    A bit says that its rule has matched up to and including its character. A
    star after a character keeps that bit alive; a star in front lets the first
    character match anywhere."""

    def __init__(self, globs: Sequence[str]):
        parts = [glob.encode() for glob in globs]
        self._always = np.array([not part.strip(b"*") for part in parts], bool)
        self._size = max(1, -(-sum(len(p.replace(b"*", b"")) for p in parts) // 64))
        self._accepts = np.zeros((256, self._size), np.uint64)
        self._first, self._anywhere, self._stays = (np.zeros(self._size, np.uint64) for _ in range(3))
        self._last = np.zeros((len(parts), 2), np.int64)
        self._empty = np.array([part == b"" for part in parts], bool)
        bit = 0
        for number, part in enumerate(parts):
            begin = bit
            for place, char in enumerate(part):
                if char == 42:
                    if bit > begin:
                        self._stays[(bit - 1) // 64] |= np.uint64(1 << (bit - 1) % 64)
                    continue
                word, mask = bit // 64, np.uint64(1 << bit % 64)
                self._accepts[char, word] |= mask
                if bit == begin:
                    self._first[word] |= mask
                    if place:
                        self._anywhere[word] |= mask
                bit += 1
            self._last[number] = (max(begin, bit - 1) // 64, max(begin, bit - 1) % 64) if bit > begin else (0, 0)

    def matches(self, column: pa.Array) -> np.ndarray:
        """A row per text and a column per glob: whether it fits the whole text."""
        data, offsets = flat(column)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, alive = offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.zeros((len(sizes), self._size), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for step, active in enumerate(alive.tolist()):
            now = state[:active]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved &= ~self._first
            moved |= self._anywhere if step else self._first
            state[:active] = (moved & self._accepts[data[starts[:active] + step]]) | (now & self._stays)
        out = np.empty((len(sizes), len(self._last)), bool)
        ends = (state[:, self._last[:, 0]] >> self._last[:, 1].astype(np.uint64)) & one
        out[order] = ends.astype(bool) & ~self._always
        out |= self._always & ~self._empty
        out[sizes == 0] |= self._empty
        return out


def judged_urls(
    pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """page_id, host, path, the name of the longest site rule that fits (null
    if none does) and the verdict, for every row of ``pages``. A null URL or
    one without ``://`` has an empty host and path. Equal long rules: the
    first listed wins. Without a rule the blocked globs decide."""
    names = [rule.name for rule in rules]
    longest_first = sorted(range(len(rules)), key=lambda k: (-len(names[k]), k))
    automaton = GlobAutomaton([*(rules[k].glob for k in longest_first), *blocked])
    labels = np.array([*(names[k] for k in longest_first), None], object)
    verdicts = np.array([*(rules[k].verdict for k in longest_first), ALLOW], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_slices(batch, "canonical"):
                fits = automaton.matches(piece.column(3))
                by_site = np.c_[fits[:, : len(rules)], np.ones(len(fits), bool)].argmax(axis=1)
                verdict = verdicts[by_site]
                verdict[(by_site == len(rules)) & fits[:, len(rules) :].any(axis=1)] = BLOCK
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:3], pa.array(labels[by_site], pa.string()), pa.array(verdict, pa.string())],
                    names=["page_id", "host", "path", "rule", "verdict"],
                )

    place = F.locate("://", F.col("url"))
    rest = F.when(place > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Neither part holds a "#", so it can mark the border between them.
    parts = pages.select("page_id", host.alias("host"), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"))
    canonical = F.concat(F.lit("."), "host", F.lit("#"), "path").alias("canonical")
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.select("*", canonical).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return judged_urls(stored_table(spark, folder, "pages"))
