"""CSV files of any columns: combined columns, inferred types and failures. All contents are made up for the test."""

from __future__ import annotations

import pytest

from casework.plans.jobs import load_any_csv_job
from casework.schemas import LANDED_FILE_SCHEMA


def landed(spark, **files: str):
    rows = [(f"{name}.csv", None, len(text), bytearray(text.encode())) for name, text in files.items()]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def test_columns_are_combined_and_typed(spark, tmp_path):
    files = landed(
        spark,
        a="id,Amount,flag,note,big\n1,.5,true,x,9223372036854775807\n+2,5.,FALSE, y ,9223372036854775808\n",
        b="note,id,Note\n\"two\nlines\", 3 ,1e5\n",
        c="only header\n")
    found = {r.column_name: tuple(r)[1:] for r in load_any_csv_job(files, str(tmp_path / "t")).collect()}
    assert found == {
        "id": ("bigint", 3, 3), "Amount": ("double", 2, 3), "flag": ("boolean", 2, 3), "note": ("string", 3, 3),
        "big": ("string", 2, 3), "Note": ("double", 1, 3), "only header": ("string", 0, 3)}
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = spark.read.parquet(str(tmp_path / "t")).orderBy("id").select("id", "Amount", "flag", "note", "Note").collect()
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert [tuple(r) for r in rows] == [
        (1, 0.5, True, "x", None), (2, 5.0, False, " y ", None), (3, None, None, "two\nlines", 1e5)]


def test_no_files_give_no_columns(spark, tmp_path):
    assert load_any_csv_job(landed(spark, a="x\n1\n").limit(0), str(tmp_path / "t")).count() == 0


def test_a_malformed_file_fails_with_its_path(spark, tmp_path):
    with pytest.raises(Exception, match="bad.csv"):
        load_any_csv_job(landed(spark, good="a\n1\n", bad="a,b\n1\n"), str(tmp_path / "t"))
