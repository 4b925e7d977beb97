"""A warehouse folder in which a load shows as a whole or not at all.

A load writes its rows of every table into folders of its own. They count only
once the load's entry is in the list of loads, which is one small file with the
load's number as its name. Two loads that run at the same time want the same
number; the second one starts over and sees what the first one has loaded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.session import path_exists

_LOADS = "_loads"


def publish_file(spark: SparkSession, path: str, text: str, draft: str) -> bool:
    """Put a small file at ``path`` as a whole; False if there is one already.
    ``draft`` is an unused path in the same file system."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    draft, final = fs.Path(draft), fs.Path(path)
    system = final.getFileSystem(conf)
    out = system.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    system.mkdirs(final.getParent())
    never_replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    try:
        fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, never_replace)
    except Exception:
        if system.exists(final):
            return False
        raise
    return True


class LoadStore:
    """The tables under ``root``. The file system must not let a rename replace
    an existing file, as HDFS does not."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def loads(self) -> list[dict]:
        """Name and last reading id of each finished load, one small row each."""
        if not path_exists(self.spark, f"{self.root}/{_LOADS}"):
            return []
        entries = self.spark.read.schema("number long, load string, last_id long").json(f"{self.root}/{_LOADS}")
        return [row.asDict() for row in entries.orderBy("number").collect()]

    def table(self, name: str, schema: str) -> DataFrame:
        """The rows of all finished loads."""
        done = [entry["load"] for entry in self.loads()]
        if not done or not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.root}/{name}")
        return rows.where(F.col("load").isin(done)).drop("load")

    def publish(self, build: Callable[[int, str], dict[str, DataFrame]]) -> None:
        """Write the tables that ``build`` returns, given the last reading id in
        use and a folder for its intermediate results, as one load. ``build`` runs
        again if another load was finished meanwhile."""
        while True:
            before = self.loads()
            last_id = max((entry["last_id"] for entry in before), default=0)
            load = f"load-{uuid.uuid4().hex}"
            for name, rows in build(last_id, f"{self.root}/_work/{load}").items():
                path = f"{self.root}/{name}/load={load}"
                rows.write.parquet(path)
                if name == "reading":
                    last_id = self.spark.read.parquet(path).agg(F.max("id")).first()[0] or last_id
            if self._enter({"number": len(before), "load": load, "last_id": last_id}):
                return

    def _enter(self, entry: dict) -> bool:
        """Add a load to the list; False if its number is taken."""
        final = f"{self.root}/{_LOADS}/{entry['number']:012d}.json"
        return publish_file(self.spark, final, json.dumps(entry), f"{self.root}/_work/{entry['load']}.json")
