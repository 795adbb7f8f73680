"""Column profiles: NULL counts, schema and value ranges.

Each profile is one wide aggregation (one scan, one row of counters) that is
then unpivoted into one row per column, instead of one query per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.columns import parse_date, pct
from casework.schemas import CODE_SYSTEMS


def missing_values(df: DataFrame) -> DataFrame:
    """NULL count and rounded NULL percentage of every column, most missing first.

    Empty strings are not missing. Ties are ordered by column name.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
        for i, c in enumerate(cols)]))
    return (wide.select(F.col("__rows"), stacked.alias("s"))
            .select("s.column_name", F.col("s.missing_count").cast("long").alias("missing_count"),
                    pct("s.missing_count", "__rows").alias("missing_percentage"))
            .orderBy(F.col("missing_percentage").desc_nulls_last(), F.col("column_name").asc()))


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-NULL count of every column, with the row total."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("non_null_count"))
        for i, f in enumerate(fields)]))
    return (wide.select(F.col("__rows"), stacked.alias("s"))
            .select(F.col("s.position").cast("int").alias("position"), "s.column_name", "s.data_type",
                    F.col("s.non_null_count").cast("long").alias("non_null_count"),
                    F.col("__rows").cast("long").alias("total_rows"))
            .orderBy("position"))


def raw_date_range(raw: DataFrame, fmt: str | None = None) -> DataFrame:
    """Smallest and largest date readable from the raw date text.

    Without a format this is the plain year-month-day cast; with ``M/d/yyyy``
    it is the staging date rule.
    """
    d = parse_date("event_date", fmt)
    return raw.agg(F.min(d).alias("min_event_date"), F.max(d).alias("max_event_date"))


def title_variants_by_code(staged: DataFrame) -> DataFrame:
    """Every (code, title text) pair per classification, counted before 2024 and from 2024.

    The four code/title pairs are stacked by one ``explode`` and counted in a
    single aggregation; NULL codes and titles are values like any other.
    """
    year = F.year("event_date")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("code_system"), F.col(code).cast("long").alias("code"),
                 F.col(title).alias("title"))
        for name, code, title in CODE_SYSTEMS]))
    stacked = staged.select(year.alias("event_year"), pairs.alias("p")).select("event_year", "p.*")
    return (stacked.groupBy("code_system", "code", "title")
            .agg(F.count_if(F.col("event_year") < 2024).cast("long").alias("before_2024"),
                 F.count_if(F.col("event_year") >= 2024).cast("long").alias("from_2024"))
            .orderBy("code_system", F.col("code").asc_nulls_last(), F.col("title").asc_nulls_last()))
