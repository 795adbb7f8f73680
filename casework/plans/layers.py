"""Layer queries over a data folder, and the reference SQL that states their results.

Each ``*_SQL`` constant is DuckDB SQL over the raw table registered as the
view ``injury_reports``; tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import layers
from casework.schemas import FEATURE_COLUMNS
from casework.session import join_path, output_root
from casework.sources.tables import read_raw_reports, write_table

# Staging rule in DuckDB: trimmed month/day/year text with a four-digit year, real dates only.
_EVENT_DATE_SQL = ("CASE WHEN regexp_full_match(trim(event_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                   "THEN CAST(try_strptime(trim(event_date), '%m/%d/%Y') AS DATE) END")

STAGING_SQL = f"""
SELECT CAST(id AS VARCHAR) AS incident_id,
       {_EVENT_DATE_SQL} AS event_date,
       employer, city, state, zip AS zip_code, latitude, longitude,
       CAST(primary_naics AS VARCHAR) AS primary_naics, final_narrative,
       nature AS nature_code, nature_title, part_of_body AS body_part_code,
       part_of_body_title AS body_part_title, event AS event_code, event_title,
       source AS source_code, source_title, secondary_source AS secondary_source_code,
       secondary_source_title, federal_state AS federal_state_flag,
       CAST(coalesce(hospitalized, 0) AS DOUBLE) AS hospitalized_count,
       CAST(coalesce(amputation, 0) AS DOUBLE) AS amputation_count,
       CAST(coalesce(loss_of_eye, 0) AS DOUBLE) AS loss_of_eye_count
FROM injury_reports
"""

# Staging as a CTE usable in other statements.
STAGED_CTE_SQL = f"staged AS ({STAGING_SQL})"

# Case table built from staging, as a CTE pair usable in other statements.
CASES_CTE_SQL = f"""
{STAGED_CTE_SQL},
cases AS (
SELECT incident_id, event_date,
       CAST(year(event_date) AS BIGINT) AS event_year,
       CAST(month(event_date) AS BIGINT) AS event_month,
       CAST(dayofweek(event_date) AS BIGINT) AS event_day_of_week,
       employer, city, state, zip_code, latitude, longitude, primary_naics,
       substr(primary_naics, 1, 2) AS naics_2_digit, substr(primary_naics, 1, 3) AS naics_3_digit,
       hospitalized_count, amputation_count, loss_of_eye_count,
       CAST(CASE WHEN amputation_count > 0 OR loss_of_eye_count > 0 THEN 1 ELSE 0 END AS INTEGER)
           AS high_severity_outcome,
       nature_title, body_part_title, event_title, source_title, secondary_source_title, final_narrative
FROM staged)
"""

INJURY_CASES_SQL = f"WITH {CASES_CTE_SQL} SELECT * FROM cases"

# Feature table as a CTE on top of the case table.
FEATURES_CTE_SQL = CASES_CTE_SQL + """,
features AS (
SELECT incident_id, event_date, event_year, event_month, event_day_of_week, state, primary_naics,
       naics_2_digit, naics_3_digit, nature_title, body_part_title, event_title, source_title,
       secondary_source_title, high_severity_outcome
FROM cases)
"""

ML_FEATURES_SQL = f"WITH {FEATURES_CTE_SQL} SELECT * FROM features"

ML_FEATURES_FILLED_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT incident_id, event_date, event_year, event_month, event_day_of_week,
       coalesce(state, 'Unknown') AS state,
       coalesce(naics_2_digit, 'Unknown') AS naics_2_digit,
       coalesce(naics_3_digit, 'Unknown') AS naics_3_digit,
       coalesce(nature_title, 'Unknown') AS nature_title,
       coalesce(body_part_title, 'Unknown') AS body_part_title,
       coalesce(event_title, 'Unknown') AS event_title,
       coalesce(source_title, 'Unknown') AS source_title,
       coalesce(secondary_source_title, 'Unknown') AS secondary_source_title,
       coalesce(final_narrative, '') AS final_narrative,
       high_severity_outcome
FROM cases
WHERE event_year IS NOT NULL AND high_severity_outcome IS NOT NULL
"""

QUARANTINE_BAD_DATES_SQL = f"""
SELECT * FROM injury_reports
WHERE event_date IS NOT NULL AND ({_EVENT_DATE_SQL}) IS NULL
"""

KEYWORD_FLAG_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT incident_id, event_date, nature_title, high_severity_outcome,
       coalesce(regexp_matches(nature_title, 'amput|eye', 'i'), false) AS keyword_match
FROM features
"""

TRAINING_FRAME_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT event_year, event_month, event_day_of_week, state, naics_2_digit, naics_3_digit, nature_title,
       body_part_title, event_title, source_title, secondary_source_title, high_severity_outcome
FROM features
"""


def cases_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case table built from the raw reports in ``data_dir``."""
    return layers.injury_cases(layers.staging(read_raw_reports(spark, data_dir)))


def features_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table built from the raw reports in ``data_dir``."""
    return layers.ml_features(cases_from_dir(spark, data_dir))


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient staging layer of the raw reports."""
    return layers.staging(read_raw_reports(spark, data_dir))


def staging_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict staging layer; evaluating it fails if any present date text is unreadable."""
    return layers.staging_strict(read_raw_reports(spark, data_dir))


def injury_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case table of the raw reports."""
    return cases_from_dir(spark, data_dir)


def store_features(features: DataFrame, path: str) -> DataFrame:
    """Replace the stored feature table at ``path`` (partitioned by event year) and read it back."""
    write_table(features, path, partition_by=["event_year"])
    spark = features.sparkSession
    stored = spark.read.parquet(path)
    return stored.withColumn("event_year", stored["event_year"].cast("long")).select(*FEATURE_COLUMNS)


def ml_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table, store it partitioned by event year, and return the stored rows."""
    path = out_path or join_path(output_root(spark), "ml_features")
    return store_features(features_from_dir(spark, data_dir), path)


def ml_features_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-path feature table with ``Unknown`` for missing categories."""
    return layers.ml_features_filled(cases_from_dir(spark, data_dir))


def quarantine_bad_dates(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Set aside raw rows with unreadable date text and let the rest proceed to staging.

    The quarantined rows are stored at ``out_path`` and returned; the other
    rows go through strict staging, which can no longer fail on a date, into
    ``out_path + "_staging"``.
    """
    path = out_path or join_path(output_root(spark), "quarantine_bad_dates")
    raw = read_raw_reports(spark, data_dir)
    write_table(layers.quarantine_bad_dates(raw), path)
    write_table(layers.staging_strict(layers.without_bad_dates(raw)), path + "_staging")
    return spark.read.parquet(path)


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a flag for outcome words in the nature title."""
    return layers.keyword_flags(features_from_dir(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year, predictors and label; fails on an empty feature table."""
    frame = layers.training_frame(features_from_dir(spark, data_dir))
    if frame.isEmpty():
        raise ValueError("the feature table is empty; there is nothing to train on")
    return frame


def staged_count(df: DataFrame) -> int:
    """Row count as a Python int (a single aggregation job)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])
