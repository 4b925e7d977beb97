"""Dimension tables from CSV folders, bound by position.

A seed folder holds CSV files with one header line each. Fields bind to the
table's columns by position, not by header name (headers may carry a
byte-order mark or other spellings). The format is that of common database
exports: fields with commas, quotes or line breaks are double-quoted with
inner quotes doubled, ``\\N`` marks a null, an empty field is an empty
string, and booleans are written ``1`` and ``0``. Line ends may be LF or
CRLF.

Spark's CSV reader cannot keep an empty field apart from the null mark (it
reads both as null), so each file is parsed by Python's csv module inside
``mapInPandas``: one task reads a file, a few thousand rows at a time, and
the checks and the typing afterwards in Spark expressions. A row with a bad
field, or with more or fewer fields than the table has columns, is kept out of
the table and listed as a load error. Seed files are dimension exports, each read
by one task; more files load in parallel.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermolake.operators.checks import MISSING, TOO_LONG
from thermolake.operators.identity import assign_identity
from thermolake.operators.records import WRONG_TYPE
from thermolake.sources.staged_json import file_system
from thermolake.tables import Column, TableSpec

NULL_MARK = r"\N"
ROWS_AT_ONCE = 5_000

# A whole field written as "\N" (quoted) is the two-character text, not a
# null. Inside quoted text every quote is doubled, so a lone quote pair
# around \N between delimiters can only be such a field; it is swapped for a
# private-use character before parsing and swapped back after.
_QUOTED_NULL_MARK = re.compile(r'(?<![^,\n])"\\N"(?=,|\r?\n|$)')
_LITERAL_MARK = "\ue000"

# The parsing step is shipped to executors by value, so workers need pandas
# but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Where a row came from, and its text if its fields do not fit the columns.
_SOURCE = ("_file", "_pos", "_misfit")
WRONG_FIELD_COUNT = "Number of fields differs from number of columns"


def _parse_files(columns: list[str]):
    width = len(columns)

    def rows_of(file: str, lines: Iterable[str]) -> Iterator[list[str | int | None]]:
        rows = csv.reader(_QUOTED_NULL_MARK.sub(_LITERAL_MARK, line) for line in lines)
        next(rows, None)
        for pos, row in enumerate(filter(None, rows)):
            if len(row) != width:
                line = io.StringIO()
                csv.writer(line, lineterminator="").writerow(row)
                text = line.getvalue().replace(_LITERAL_MARK, NULL_MARK)
                yield row[:1] + [None] * (width - 1) + [file, pos, text]
                continue
            values = [None if v == NULL_MARK else NULL_MARK if v == _LITERAL_MARK else v for v in row]
            yield values + [file, pos, None]

    def parse(batches):
        # Long notes are a matter for the load's length checks.
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            for file, path in zip(pdf["file"], pdf["path"]):
                fs, place = file_system(quote(path, safe="/:"))
                with fs.open_input_stream(place, compression=None) as raw:
                    # The signature drops a byte-order mark.
                    rows = rows_of(file, io.TextIOWrapper(raw, "utf-8-sig", errors="replace", newline=""))
                    while part := list(islice(rows, ROWS_AT_ONCE)):
                        yield pd.DataFrame(part, columns=[*columns, *_SOURCE], dtype=object)

    return parse


def read_positional_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every CSV file under ``path`` with its header line skipped and its
    fields bound by position to ``columns``, as text. The further columns
    _file, _pos and _misfit tell the source of a row, and its text if it has
    the wrong number of fields; of these, only the first field is kept."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.select(F.col("_metadata.file_path").alias("file"), "path")
    schema = StructType([StructField(c, StringType()) for c in columns])
    schema = schema.add("_file", "string").add("_pos", "long").add("_misfit", "string")
    return files.mapInPandas(_parse_files(columns), schema)


def _typed(text: F.Column, type_name: str) -> F.Column:
    if type_name == "boolean":
        return F.when(text == F.lit("1"), F.lit(True)).when(text == F.lit("0"), F.lit(False))
    if type_name == "string":
        return text
    return text.try_cast(type_name)


def _file_columns(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns if c.name not in spec.generated]


def _field_problem(column: Column) -> F.Column:
    """What is wrong with a field's text; null if nothing is."""
    text = F.col(column.name)
    reason = F.when(text.isNull(), F.lit(MISSING) if column.required else F.lit(None))
    reason = reason.when(_typed(text, column.type).isNull(), F.lit(WRONG_TYPE))
    if column.max_bytes is not None:
        reason = reason.when(F.octet_length(text) > column.max_bytes, F.lit(TOO_LONG))
    return F.when(reason.isNotNull(), F.struct(F.lit(column.name).alias("column_name"), text.alias("raw_value"), reason.alias("reason")))


def checked_csv_rows(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every row under ``path`` as text, with its source and ``problems``: one
    for each field that has no value where one is needed, cannot be read as the
    column's type, or is too long; a single one without a column name if the
    number of fields is wrong."""
    columns = [c for c in spec.columns if c.name not in spec.generated]
    none = F.lit(None).cast("string").alias("raw_value")
    misfit = F.array(F.struct(F.lit("").alias("column_name"), none, F.lit(WRONG_FIELD_COUNT).alias("reason")))
    fields = F.array_compact(F.array(*map(_field_problem, columns)))
    rows = read_positional_csv(spark, path, [c.name for c in columns])
    return rows.withColumn("problems", F.when(F.col("_misfit").isNull(), fields).otherwise(misfit))


def typed_csv_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of text typed to the columns that a CSV file of ``spec`` has."""
    return rows.select(*(_typed(F.col(c.name), c.type).alias(c.name) for c in spec.columns if c.name not in spec.generated))


def csv_load_errors(checked: DataFrame, spec: TableSpec, starttime: F.Column) -> DataFrame:
    """The ``checked_csv_rows`` with problems, in the load-error layout."""
    text = F.to_csv(F.struct(*_file_columns(spec)), {"nullValue": NULL_MARK})
    return checked.where(F.size("problems") > 0).select(
        starttime.alias("starttime"), F.lit(spec.name).alias("table_name"), F.col("_file").alias("file"),
        F.col("_pos").alias("pos"), F.coalesce("_misfit", text).alias("record"), "problems",
    )


def load_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """One seed table from its CSV folder, typed to ``spec``. Generated
    columns are not in the files; they get fresh unique ids. Rows with the
    wrong number of fields are left to ``csv_load_errors``."""
    file_columns = _file_columns(spec)
    text = read_positional_csv(spark, path, file_columns).where("_misfit IS NULL")
    typed = typed_csv_rows(text, spec)
    for name in spec.generated:
        typed = assign_identity(typed, column=name)
    return typed.select(*spec.names)
