"""Report sink: one CSV file per aggregated report, header first, row order and white space kept.

Only bounded, aggregated results (a top-k, one row per label, year or
column) are written this way: the report is collected once and its file is
written through the cluster file system, replacing the previous file's
content. Titles that differ only by a leading space stay distinct, because
text with outer spaces is quoted and the reader keeps white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quoteAll": "false",
    "lineSep": "\n",
    "multiLine": "true",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_rows_csv` with its known schema."""
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under ``path`` (or of ``path`` itself)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out, it = [], fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return out


def _csv_field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, (int,)):
        return str(value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    text = str(value)
    if text == "" or text != text.strip() or any(ch in text for ch in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


def write_rows_csv(spark: SparkSession, rows: list, columns: list[str], path: str) -> str:
    """Write an already collected, small report as the single CSV file ``path + '.csv'`` (replaced).

    For bounded results (a top-k, one row per year or label) this avoids a
    Spark write job per report; the file reads back with :func:`read_report_csv`
    to the same rows: NULL is an empty field, an empty text is ``""``, and
    text with outer spaces, commas, quotes or line breaks is quoted.
    """
    target = path if path.endswith(".csv") else path + ".csv"
    lines = [",".join(_csv_field(c) for c in columns)]
    lines += [",".join(_csv_field(v) for v in row) for row in rows]
    data = ("\n".join(lines) + "\n").encode("utf-8")
    fs, htarget = _fs(spark, target)
    stream = fs.create(htarget, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    return target
