"""Ingest landed delivery files (ZIP archives or plain CSV) into the typed raw report table.

The input is a binary-file listing (path, modificationTime, length, content),
as ``spark.read.format("binaryFile")`` produces or as stored in a table. Each
file is decoded inside an executor task by ``mapInPandas``: files are spread
over tasks, and each task streams its rows out in bounded pandas chunks, so
no file passes through the driver and no task holds more than one file's
text and one chunk of rows.

Rules: a ``.zip`` path contributes its first member, in archive order, whose
name ends in ``.csv`` (case-sensitive); a ``.csv`` path contributes its whole
content. Text is UTF-8 with one header line, comma separators and
double-quote quoting (doubled quotes inside; quoted fields may span lines;
LF or CRLF line ends). Header names map to column names in lower case, with
``_`` for a space and before an inner capital; unknown headers are dropped
and absent columns are NULL. The common NULL tokens become NULL; all other
text is kept exactly. A malformed archive or CSV fails the job naming the
file.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casework.schemas import NULL_TOKENS, RAW_COLUMNS, RAW_SCHEMA

LANDED_ROW_SCHEMA = StructType(list(RAW_SCHEMA.fields) + [StructField("source_path", StringType(), True)])
CHUNK_ROWS = 20_000

_TYPES = dict(RAW_COLUMNS)
_INNER_CAPITAL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


class LandedFileError(ValueError):
    """A landed file that cannot be read as an archive or as CSV."""


def header_to_column(header: str) -> str:
    """Published header -> column name: ``EventDate`` -> ``event_date``, ``Primary NAICS`` -> ``primary_naics``."""
    spaced = _INNER_CAPITAL.sub("_", header.strip())
    return re.sub(r"\s+", "_", spaced).lower()


def csv_member(path: str, content: bytes) -> bytes | None:
    """The bytes that a landed file contributes, or None if it contributes nothing."""
    if path.endswith(".zip"):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.filename.endswith(".csv"):
                        return archive.read(info)
        except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError) as exc:
            raise LandedFileError(f"{path}: not a readable ZIP archive ({exc})") from exc
        return None
    if path.endswith(".csv"):
        return content
    return None


def _convert(value: str | None, kind: str, path: str, line: int, column: str):
    if value is None or value in NULL_TOKENS:
        return None
    if kind == "string":
        return value
    try:
        if kind == "double":
            return float(value)
        try:
            return int(value)
        except ValueError:
            number = float(value)
            if not number.is_integer():
                raise
            return int(number)
    except ValueError as exc:
        raise LandedFileError(f"{path}: line {line}: {column} is not a {kind}: {value!r}") from exc


def csv_lines(path: str, data: bytes) -> Iterator[tuple[int, list[str]]]:
    """The header and every data line of one CSV text, with line numbers; all have as many fields as the header."""
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise LandedFileError(f"{path}: not UTF-8 text ({exc})") from exc
    csv.field_size_limit(2**31 - 1)  # narratives may be longer than the module's default of 131,072 characters
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True,
                        strict=True)
    width = None
    try:
        for fields in reader:
            if width is None:
                width = len(fields)
            elif fields and len(fields) != width:
                raise LandedFileError(f"{path}: line {reader.line_num}: {len(fields)} fields, header has {width}")
            if fields:
                yield reader.line_num, fields
    except csv.Error as exc:
        raise LandedFileError(f"{path}: malformed CSV near line {reader.line_num} ({exc})") from exc


def parse_csv(path: str, data: bytes) -> Iterator[pd.DataFrame]:
    """Typed rows of one CSV text, in chunks of at most ``CHUNK_ROWS`` rows."""
    lines = csv_lines(path, data)
    _, header = next(lines, (0, []))
    positions = {n: i for i, n in enumerate(map(header_to_column, header)) if n in _TYPES}
    columns = {name: [] for name, _ in RAW_COLUMNS}

    def flush() -> pd.DataFrame:
        frame = pd.DataFrame({name: pd.Series(values, dtype=_pandas_dtype(_TYPES[name]))
                              for name, values in columns.items()})
        frame["source_path"] = path
        for values in columns.values():
            values.clear()
        return frame

    count = 0
    for line, fields in lines:
        for name, _ in RAW_COLUMNS:
            i = positions.get(name)
            columns[name].append(None if i is None else _convert(fields[i], _TYPES[name], path, line, name))
        count += 1
        if count == CHUNK_ROWS:
            yield flush()
            count = 0
    if count:
        yield flush()


def _pandas_dtype(kind: str) -> str:
    return {"bigint": "Int64", "double": "Float64", "string": "object"}[kind]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            member = csv_member(path, bytes(content))
            if member is not None:
                yield from parse_csv(path, member)


def _spread(landed: DataFrame) -> DataFrame:
    """Paths and contents, files spread over tasks."""
    tasks = 4 * landed.sparkSession.sparkContext.defaultParallelism  # a stated number, which Spark does not merge again
    return landed.select("path", "content").repartition(tasks, "path")


def landed_report_rows(landed: DataFrame) -> DataFrame:
    """Typed report rows of every landed file, with ``source_path``; one row per CSV data line."""
    return _spread(landed).mapInPandas(_decode_batches, LANDED_ROW_SCHEMA)


def _text_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            member = csv_member(path, bytes(content))
            lines = csv_lines(path, member) if member is not None else iter(())
            _, header = next(lines, (0, []))
            if len(set(header)) < len(header):
                raise LandedFileError(f"{path}: the header names a column twice")
            rows = [(False, header, [None] * len(header))] if header else []
            for _, fields in lines:
                rows.append((True, header, [None if x in NULL_TOKENS else x for x in fields]))
                if len(rows) == CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=["is_line", "names", "fields"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["is_line", "names", "fields"])


def landed_text_rows(landed: DataFrame) -> DataFrame:
    """Every line of every landed CSV as text: is_line, names (the file's header) and fields.

    Each file's header itself comes as a row without values whose is_line is
    false, so that a file without data lines still tells its columns.
    """
    return _spread(landed).mapInPandas(_text_batches, "is_line boolean, names array<string>, fields array<string>")


def infer_columns(text_rows: DataFrame) -> DataFrame:
    """Per header text of :func:`landed_text_rows`: column_name, data_type and non_null_count.

    The type is the first of bigint, double, boolean and string that all values
    of the column fit, in all files. Digits beyond 64 bits are text, not numbers.
    """
    value = F.col("cell.fields")
    digits = value.rlike(r"^ *[+-]?[0-9]+ *$")
    whole = digits & value.try_cast("bigint").isNotNull()
    decimal = value.rlike(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$") & (whole | ~digits)
    truth = value.isin("true", "false", "True", "False", "TRUE", "FALSE")
    fits = lambda condition: F.bool_and(F.when(value.isNotNull(), condition))  # null for a column without values
    return (text_rows.select(F.explode(F.arrays_zip("names", "fields")).alias("cell"))
            .groupBy(F.col("cell.names").alias("column_name"))
            .agg(F.when(fits(whole), "bigint").when(fits(decimal), "double").when(fits(truth), "boolean")
                 .otherwise("string").alias("data_type"), F.count(value).alias("non_null_count")))


def typed_table(text_rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """The data lines as one table with the given columns; a column that a file lacks is NULL in its rows."""
    return text_rows.where("is_line").select(*(
        F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int")).cast(kind).alias(name)
        for name, kind in types.items()))


def files_without_rows(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Landed paths that contributed no rows (for example archives without a ``.csv`` member)."""
    seen = rows.select(F.col("source_path").alias("path")).distinct()
    return landed.select("path").join(seen, "path", "left_anti")


def read_report_files(spark, path: str, recursive: bool = True) -> DataFrame:
    """Typed report rows of delivery files (ZIP or CSV) stored under ``path``.

    Spark's binary-file source lists and reads the files, one file per row and
    files spread over tasks; the same decoder as for a landed-file table then
    turns each into rows.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
               .load(path).select(F.col("path"), "modificationTime", "length", "content"))
    return landed_report_rows(listing)
