"""A stored table in ranges, of which a merge rewrites only those it touches.

Every merge writes the new contents of its ranges into a folder of their own
and then publishes a list that names, for each range, the folder to read. The
list is one small file, so readers see a merge as a whole or not at all, and a
merge that died leaves only files that no list names. Folders that newer ones
replace stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from thermolake.plans.load_store import publish_file

_LISTS = "_ranges"


class RangeTable:
    """The table under ``root`` with the columns of ``schema``, of which
    ``key``, a whole number and never null, is the range of a row. The lists
    hold an entry per range, so a range should be as wide as a day of data."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str) -> None:
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def rows(self) -> DataFrame:
        return self._read(self._newest()[1])

    def merge(self, ranges: Iterable[int], build: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replace each of ``ranges`` by the rows that ``build`` makes of their
        present ones, and return the ranges written. ``build`` must keep at least
        a row of each; it runs again if another merge came first. Every partition
        that it returns becomes a file in each range that it has rows of."""
        wanted = {str(value) for value in ranges}
        while wanted:
            number, folders = self._newest()
            rows = build(self._read({value: folder for value, folder in folders.items() if value in wanted}))
            folder = uuid.uuid4().hex
            rows.write.partitionBy(self.key).parquet(f"{self.root}/part={folder}")
            written = {name.partition("=")[2]: folder for name in self._names(f"part={folder}/{self.key}=*")}
            entry = json.dumps({**folders, **written})
            if publish_file(self.spark, f"{self.root}/{_LISTS}/{number + 1:012d}.json", entry, f"{self.root}/_drafts/{folder}"):
                return sorted(map(int, written))
        return []

    def _newest(self) -> tuple[int, dict[str, str]]:
        """The number of the newest list, or 0, and what it names."""
        names = self._names(f"{_LISTS}/*.json")
        if not names:
            return 0, {}
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_LISTS}/{max(names)}")
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            return int(max(names).partition(".")[0]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _names(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().getName() for status in found or []]

    def _read(self, folders: Mapping[str, str]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not folders:
            return empty
        paths = [f"{self.root}/part={folder}/{self.key}={value}" for value, folder in sorted(folders.items())]
        return self.spark.read.schema(empty.schema).option("basePath", self.root).parquet(*paths).select(*empty.columns)
