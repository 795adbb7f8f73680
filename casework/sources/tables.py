"""Reading the stored tables by name and writing layer tables.

Tables are Parquet, so filters and column pruning reach the scan: a report
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.schemas import DELIVERY_SCHEMA, LANDED_FILE_SCHEMA, RAW_SCHEMA
from casework.session import join_path, new_run_folder


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the columns of ``schema`` by name, in its order, cast to its types.

    Columns the input lacks become NULL, so a reader tolerates older layouts;
    extra input columns are dropped.
    """
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_raw_reports(spark: SparkSession, data_dir: str, name: str = "injury_reports") -> DataFrame:
    """The raw report table with its 28 columns, typed."""
    return conform(scan_table(spark, data_dir, name), RAW_SCHEMA)


def read_report_updates(spark: SparkSession, data_dir: str, name: str = "report_updates") -> DataFrame:
    """The delivered report lines: delivery id, arrival time, line number and the 28 raw columns."""
    return conform(scan_table(spark, data_dir, name), DELIVERY_SCHEMA)


def read_landed_files(spark: SparkSession, data_dir: str, name: str = "landed_files") -> DataFrame:
    """The landed delivery files as a binary-file listing (path, time, length, content)."""
    return conform(scan_table(spark, data_dir, name), LANDED_FILE_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` at ``path`` as Parquet, fully replacing what was there.

    The rows are computed into a folder of their own first, so a failure leaves
    the old table as it was, and ``df`` may itself read from ``path``.
    """
    spark = df.sparkSession
    computed = new_run_folder(spark, "table")
    df.write.parquet(computed)
    writer = spark.read.schema(df.schema).parquet(computed).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(computed)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a layer: as a temporary view (``kind="view"``), or stored at ``path`` and read back (``"table"``).

    Views stay lazy, so chained layers still compile into one stage; a stored
    table is fully replaced and cuts the lineage for everything read from it.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a stored table needs a path")
        write_table(df, path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown kind {kind!r}; use 'view' or 'table'")
