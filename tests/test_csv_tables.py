"""Seed CSV folders: header skipped per file, fields bound by position,
\\N as null, empty fields as empty strings, 1/0 booleans, quoted fields with
commas, quotes and line breaks, byte-order marks and CRLF line ends."""

from __future__ import annotations

import datetime
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from thermolake.plans.warehouse import create_star_schema, file_layout, load_csv_folder, write_clustered
from thermolake.sources import csv_tables
from thermolake.sources.csv_tables import load_csv_table
from thermolake.tables import MAKER, SENSOR_DEVICE, SENSOR_LINK

# Made-up device rows for the test; the header names differ from the table's
# on purpose, since binding is by position.
FILE_A = (
    "﻿ID,GUID,MAC,SKU,UPC,ACTIVE,NOTES\r\n"
    '1,g-1,00:11,SKU-1,123456789012,1,"moved, then\r\nre-mounted"\r\n'
    '2,g-2,00:12,SKU-2,123456789013,0,\r\n'
)
FILE_B = (
    "id,guid,mac,sku,upc,active,notes\n"
    '3,g-3,00:13,SKU-3,123456789014,\\N,"said ""hi"""\n'
    "4,g-4,00:14,SKU-4,123456789015,1,\\N\n"
)


def _folder(files: dict[str, str]) -> str:
    path = tempfile.mkdtemp(prefix="seed-")
    for name, text in files.items():
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return path


def test_devices_bind_by_position(spark):
    rows = load_csv_table(spark, _folder({"a.csv": FILE_A, "b.csv": FILE_B}), SENSOR_DEVICE).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "g-1", "00:11", "SKU-1", "123456789012", True, "moved, then\r\nre-mounted"),
        (2, "g-2", "00:12", "SKU-2", "123456789013", False, ""),
        (3, "g-3", "00:13", "SKU-3", "123456789014", None, 'said "hi"'),
        (4, "g-4", "00:14", "SKU-4", "123456789015", True, None),
    ]


def test_links_get_fresh_unique_ids(spark):
    text = "sensor_id,manufacturer_id,location_id,history_id,message_guid\n" + "".join(
        f"{k},1,2,{k},g-{k}\n" for k in range(50)
    )
    rows = load_csv_table(spark, _folder({"a.csv": text, "b.csv": text}), SENSOR_LINK).collect()
    assert len(rows) == 100
    assert len({r.id for r in rows}) == 100
    assert sorted(r.history_id for r in rows) == sorted(list(range(50)) * 2)


def test_quoted_null_mark_is_text(spark):
    text = "id,guid,mac,sku,upc,active,notes\n" + '5,g-5,00:15,SKU-5,123456789016,1,"\\N"\n' \
        + '6,g-6,00:16,SKU-6,123456789017,1,"a,""\\N"",b"\n'
    rows = load_csv_table(spark, _folder({"a.csv": text}), SENSOR_DEVICE).orderBy("id").collect()
    assert [r.notes for r in rows] == ["\\N", 'a,"\\N",b']


def test_bad_rows_become_load_errors_and_the_others_load(spark, tmp_path):
    # Made-up makers: an unquoted comma, a short row, an id that is no number, missing values, a long name.
    text = "id,name,website,notes\n" + "1,Acme, Inc,site,note\n" + "2,Short\n" + '3,"Good\nname",site,\\N\n' \
        + f'4x,\\N,site,\\N\n5,{"é" * 51},"",x\n'
    create_star_schema(spark, "csv_load_test", str(tmp_path / "db"))
    for _ in range(2):
        load_csv_folder(spark, "csv_load_test", MAKER, _folder({"a.csv": text}), datetime.datetime(2026, 1, 1))
        assert [tuple(r) for r in spark.table("csv_load_test.manufacturer").collect()] == [(3, "Good\nname", "site", None)]
    errors = spark.table("csv_load_test.load_error").orderBy("pos").collect()[::2]
    assert [(e.table_name, e.pos, e.record.split(",")[0], [(p.column_name, p.raw_value) for p in e.problems]) for e in errors] == [
        ("maker", 0, "1", [("", None)]), ("maker", 1, "2", [("", None)]), ("maker", 3, "4x", [("id", "4x"), ("name", None)]), ("maker", 4, "5", [("name", "é" * 51)]),
    ]
    spark.sql("DROP DATABASE csv_load_test CASCADE")


def test_clustered_files_do_not_overlap(spark, tmp_path):
    write_clustered(spark.range(5000).select((F.col("id") * 37 % 5000).alias("ts")), str(tmp_path / "t"), partitions=6)
    files = file_layout(spark, str(tmp_path / "t")).orderBy("file_rank").collect()
    assert len(files) == 6 and sum(f.rows for f in files) == 5000
    assert all(a.max_key < b.min_key for a, b in zip(files, files[1:]))
    write_clustered(spark.range(100).withColumnRenamed("id", "ts"), str(tmp_path / "small"))
    assert file_layout(spark, str(tmp_path / "small")).count() == 1


def test_a_large_file_passes_in_parts():
    path = _folder({"a.csv": "id,name\n" + "".join(f"{k},n\n" for k in range(12_001))}) + "/a.csv"
    parts = list(csv_tables._parse_files(["id", "name"])([pd.DataFrame({"file": [path], "path": [path]})]))
    assert [len(part) for part in parts] == [5_000, 5_000, 2_001]
    assert parts[-1].iloc[-1].tolist() == ["12000", "n", path, 12_000, None]
