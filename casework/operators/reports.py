"""Exploratory reports over the case and feature tables.

Every report aggregates before it orders: a grouped count is partially
aggregated on each executor, so a hot value (one employer holding a third of
all rows) costs one map-side counter, not one overloaded task. Windows run
only over aggregated rows whose number is bounded by the groups, never over
case rows. Ordering always breaks ties by the group key (ascending, NULL last)
so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.columns import keyword_match, month_start, pct
from casework.schemas import CASE_COLUMNS, LABEL, TITLE_SYSTEMS


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def top_k(df: DataFrame, column: str, k: int, count_name: str = "cases", include_null: bool = False) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their row counts.

    Ties are broken by the value ascending (byte order), NULL last. With
    ``include_null`` a missing value competes as its own group.
    """
    src = df if include_null else df.where(F.col(column).isNotNull())
    return (src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
            .limit(k))


def severity_rate(df: DataFrame, column: str, min_cases: int = 0, k: int | None = None) -> DataFrame:
    """Per non-NULL value of ``column``: cases, high-severity cases and their rounded percentage.

    Groups under ``min_cases`` rows are left out. Ranked by the rounded rate
    descending, then the value; ``k`` keeps the first ``k``.
    """
    out = (df.where(F.col(column).isNotNull())
           .groupBy(column)
           .agg(F.count(F.lit(1)).alias("total_cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"))
           .where(F.col("total_cases") >= min_cases)
           .withColumn("high_severity_rate", pct("high_severity_cases", "total_cases"))
           .orderBy(F.col("high_severity_rate").desc(), F.col(column).asc_nulls_last()))
    return out.limit(k) if k is not None else out


def severity_rate_by_state_year(cases: DataFrame) -> DataFrame:
    """Cases, high-severity cases and rounded percentage per (state, event year)."""
    return (cases.where(F.col("state").isNotNull() & F.col("event_year").isNotNull())
            .groupBy("state", "event_year")
            .agg(F.count(F.lit(1)).alias("total_cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"))
            .withColumn("high_severity_rate", pct("high_severity_cases", "total_cases"))
            .orderBy("state", "event_year"))


def label_counts(df: DataFrame, count_name: str = "cases") -> DataFrame:
    """Rows per label value, ordered by label ascending (NULL last)."""
    return (df.groupBy(LABEL).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(LABEL).asc_nulls_last()))


def target_distribution(cases: DataFrame) -> DataFrame:
    """Cases per label with each label's rounded percentage of all cases.

    The denominator is a window sum over the (at most three) label groups.
    """
    everything = Window.partitionBy()
    return (label_counts(cases)
            .withColumn("percentage", pct("cases", F.sum("cases").over(everything)))
            .orderBy(F.col(LABEL).asc_nulls_last()))


def target_value_counts(features: DataFrame) -> DataFrame:
    """Rows per label value, NULL as its own value, largest first."""
    return (features.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(LABEL).asc_nulls_last()))


def target_proportions(features: DataFrame) -> DataFrame:
    """Unrounded share of each non-NULL label among rows with a label, largest first."""
    everything = Window.partitionBy()
    return (features.where(F.col(LABEL).isNotNull())
            .groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
            .select(LABEL, (F.col("n") / F.sum("n").over(everything)).alias("proportion"))
            .orderBy(F.col("proportion").desc(), F.col(LABEL).asc_nulls_last()))


def cases_by_year(cases: DataFrame) -> DataFrame:
    """Cases per event year (NULL year as one group, last); empty years are not filled in."""
    return (cases.groupBy("event_year").agg(F.count(F.lit(1)).alias("cases"))
            .orderBy(F.col("event_year").asc_nulls_last()))


def date_range(cases: DataFrame) -> DataFrame:
    """First and last event date and the total number of cases."""
    return cases.agg(F.min("event_date").alias("min_event_date"), F.max("event_date").alias("max_event_date"),
                     F.count(F.lit(1)).alias("total_cases"))


def outcome_totals(raw: DataFrame) -> DataFrame:
    """Sums of the three outcome counts over raw reports, NULL as 0."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0.0))), F.lit(0.0))
    return raw.agg(total("hospitalized").alias("total_hospitalized"),
                   total("amputation").alias("total_amputations"),
                   total("loss_of_eye").alias("total_loss_of_eye"))


def top_per_group(df: DataFrame, group: str, column: str, k: int, count_name: str = "cases") -> DataFrame:
    """The ``k`` most frequent values of ``column`` within each ``group``.

    Counts are aggregated first; the ranking window then runs over one row per
    (group, value), never over the input rows.
    """
    counted = (df.where(F.col(group).isNotNull() & F.col(column).isNotNull())
               .groupBy(group, column).agg(F.count(F.lit(1)).alias(count_name)))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(column).asc())
    return (counted.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(group, "rank", column, count_name)
            .orderBy(group, "rank"))


def top_employers(cases: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` employers (exact text) with most reports, with their high-severity counts."""
    return (cases.where(F.col("employer").isNotNull())
            .groupBy("employer")
            .agg(F.count(F.lit(1)).alias("cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"))
            .orderBy(F.col("cases").desc(), F.col("employer").asc())
            .limit(k))


def repeat_injury_employers(cases: DataFrame, days: int = 365, min_cases: int = 2) -> DataFrame:
    """Employers with ``min_cases`` or more high-severity cases within ``days`` consecutive days.

    Columns: employer (lower case, outer spaces removed), cases (all its
    high-severity cases), most_in_year (the most that one such stretch holds) and
    year_start (the first day of the earliest such stretch). Cases are counted per
    employer and day first, so the window holds a row per day, not per case.
    """
    severe = cases.where((F.col(LABEL) == 1) & F.col("event_date").isNotNull()).distinct()
    daily = (severe.groupBy(F.lower(F.trim("employer")).alias("employer"), "event_date").agg(F.count("*").alias("n"))
             .where("employer != ''").withColumn("day", F.unix_date("event_date")))
    ahead = Window.partitionBy("employer").orderBy("day").rangeBetween(0, days - 1)
    return (daily.withColumn("held", F.sum("n").over(ahead)).groupBy("employer")
            .agg(F.sum("n").alias("cases"), F.max("held").alias("most_in_year"),
                 F.max_by("event_date", F.struct("held", -F.col("day"))).alias("year_start"))
            .where(F.col("most_in_year") >= min_cases))


def leakage_counts(flagged: DataFrame) -> DataFrame:
    """Label counts among rows whose nature title names an outcome word."""
    return (flagged.where(F.col("keyword_match"))
            .dropna(subset=["nature_title", LABEL])
            .groupBy("nature_title", LABEL).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("nature_title").asc(), F.col(LABEL).asc()))


def narrative_keyword_counts(filled: DataFrame) -> DataFrame:
    """Rows per (label, narrative mentions an outcome word)."""
    return (filled.withColumn("mentions", keyword_match("final_narrative"))
            .groupBy(LABEL, "mentions").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col(LABEL).asc_nulls_last(), "mentions"))


def preview_rows(cases: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` case rows in key order (id text, then date, NULL last, then the other columns).

    Runs as a distributed top-``n``: each partition keeps its best ``n`` rows.
    """
    order = [F.col(c).asc_nulls_last() for c in CASE_COLUMNS if c in cases.columns]
    out = cases.orderBy(*order).limit(n)
    return out.select(*columns) if columns else out


def monthly_case_trend(cases: DataFrame) -> DataFrame:
    """Monthly cases and high-severity cases with trailing twelve-month totals and rate.

    Every month from the first to the last month with a case is present; empty
    months count 0. The month calendar is generated from the data's range, so
    its size grows with the time span, not with the row count; the rolling
    window runs over one row per month.
    """
    monthly = (cases.where(F.col("event_date").isNotNull())
               .groupBy(month_start("event_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("cases"), F.sum(LABEL).cast("long").alias("high_severity_cases")))
    calendar = (monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")))
    filled = (calendar.join(monthly, "month", "left")
              .select("month", F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
                      F.coalesce("high_severity_cases", F.lit(0)).cast("long").alias("high_severity_cases")))
    trailing = Window.orderBy("month").rowsBetween(-11, Window.currentRow)
    return (filled
            .withColumn("rolling_12_cases", F.sum("cases").over(trailing).cast("long"))
            .withColumn("rolling_12_high", F.sum("high_severity_cases").over(trailing).cast("long"))
            .withColumn("rolling_12_rate", pct("rolling_12_high", "rolling_12_cases"))
            .orderBy("month"))


def cases_rollup_state_year(cases: DataFrame) -> DataFrame:
    """Counts per (state, year), per state and in total, in one rollup aggregation."""
    g = (cases.rollup("state", "event_year")
         .agg(F.count(F.lit(1)).alias("cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "state_year").when(F.col("_gid") == 1, "state").otherwise("total"))
    return (g.select(level.alias("level"), "state", "event_year", "cases", "high_severity_cases")
            .orderBy("level", F.col("state").asc_nulls_last(), F.col("event_year").asc_nulls_last()))


def geo_grid_counts(cases: DataFrame) -> DataFrame:
    """Cases and high-severity cases per one-degree latitude/longitude cell of valid geocodes."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
             & ~((lat == 0.0) & (lon == 0.0)))
    return (cases.where(valid)
            .groupBy(F.floor(lat).cast("long").alias("cell_lat"), F.floor(lon).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"))
            .orderBy("cell_lat", "cell_lon"))


def invalid_coordinates(cases: DataFrame) -> DataFrame:
    """Cases whose geocode is out of range or the placeholder point (0, 0)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (~lat.between(-90.0, 90.0)) | (~lon.between(-180.0, 180.0)) | ((lat == 0.0) & (lon == 0.0))
    return (cases.where(lat.isNotNull() & lon.isNotNull() & bad)
            .select("incident_id", "event_date", "state", "latitude", "longitude"))


def title_first_seen(cases: DataFrame) -> DataFrame:
    """First and last event year and row count of every exact title text per classification.

    The five title columns are stacked into (system, title, year) rows by one
    ``unpivot`` before a single aggregation, so the table is scanned once.
    """
    stacked = (cases.where(F.col("event_year").isNotNull())
               .select("event_year", *[F.col(c).alias(name) for name, c in TITLE_SYSTEMS])
               .unpivot("event_year", [name for name, _ in TITLE_SYSTEMS], "code_system", "title")
               .where(F.col("title").isNotNull()))
    return (stacked.groupBy("code_system", "title")
            .agg(F.min("event_year").alias("first_year"), F.max("event_year").alias("last_year"),
                 F.count(F.lit(1)).alias("rows"))
            .orderBy("code_system", "title"))
