"""Data-quality queries over a data folder, with DuckDB SQL stating their results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import layers, quality
from casework.plans.layers import FEATURES_CTE_SQL, STAGED_CTE_SQL
from casework.schemas import LABEL
from casework.sources.tables import read_raw_reports

NOT_NULL_VIOLATIONS_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT 'staging' AS layer, 'incident_id' AS column_name, incident_id, event_date FROM staged WHERE incident_id IS NULL
UNION ALL SELECT 'staging', 'event_date', incident_id, event_date FROM staged WHERE event_date IS NULL
UNION ALL SELECT 'injury_cases', 'incident_id', incident_id, event_date FROM cases WHERE incident_id IS NULL
UNION ALL SELECT 'injury_cases', 'event_date', incident_id, event_date FROM cases WHERE event_date IS NULL
UNION ALL SELECT 'injury_cases', 'high_severity_outcome', incident_id, event_date FROM cases
          WHERE high_severity_outcome IS NULL
UNION ALL SELECT 'ml_features', 'incident_id', incident_id, event_date FROM features WHERE incident_id IS NULL
UNION ALL SELECT 'ml_features', 'event_date', incident_id, event_date FROM features WHERE event_date IS NULL
UNION ALL SELECT 'ml_features', 'high_severity_outcome', incident_id, event_date FROM features
          WHERE high_severity_outcome IS NULL
"""

ACCEPTED_VALUE_VIOLATIONS_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT 'injury_cases' AS layer, high_severity_outcome AS value, count(*) AS row_count FROM cases
WHERE high_severity_outcome NOT IN (0, 1) GROUP BY 2
UNION ALL
SELECT 'ml_features', high_severity_outcome, count(*) FROM features
WHERE high_severity_outcome NOT IN (0, 1) GROUP BY 2
"""

DUPLICATE_KEY_VIOLATIONS_SQL = f"""
WITH {STAGED_CTE_SQL}
SELECT incident_id, event_date, count(*) AS row_count FROM staged GROUP BY 1, 2 HAVING count(*) > 1
"""

REUSED_IDS_SQL = f"""
WITH {STAGED_CTE_SQL}
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY incident_id) AS id_rows FROM staged WHERE incident_id IS NOT NULL)
WHERE id_rows > 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM injury_reports GROUP BY ALL HAVING count(*) > 1
"""

QUALITY_SUITE_SQL = f"""
WITH {FEATURES_CTE_SQL},
dup AS (SELECT count(*) AS n FROM (SELECT 1 FROM staged GROUP BY incident_id, event_date HAVING count(*) > 1)),
bad AS (SELECT count(DISTINCT high_severity_outcome) FILTER (WHERE high_severity_outcome NOT IN (0, 1)) AS n FROM cases),
bad_features AS (SELECT count(DISTINCT high_severity_outcome) FILTER (WHERE high_severity_outcome NOT IN (0, 1)) AS n
                 FROM features),
r AS (
  SELECT 'staging' AS layer, 'not_null' AS "check", 'incident_id' AS column_name,
         (SELECT count(*) FILTER (WHERE incident_id IS NULL) FROM staged) AS failures
  UNION ALL SELECT 'staging', 'not_null', 'event_date', (SELECT count(*) FILTER (WHERE event_date IS NULL) FROM staged)
  UNION ALL SELECT 'staging', 'unique_combination', 'incident_id, event_date', (SELECT n FROM dup)
  UNION ALL SELECT 'injury_cases', 'not_null', 'incident_id', (SELECT count(*) FILTER (WHERE incident_id IS NULL) FROM cases)
  UNION ALL SELECT 'injury_cases', 'not_null', 'event_date', (SELECT count(*) FILTER (WHERE event_date IS NULL) FROM cases)
  UNION ALL SELECT 'injury_cases', 'not_null', 'high_severity_outcome',
                   (SELECT count(*) FILTER (WHERE high_severity_outcome IS NULL) FROM cases)
  UNION ALL SELECT 'injury_cases', 'accepted_values', 'high_severity_outcome', (SELECT n FROM bad)
  UNION ALL SELECT 'ml_features', 'not_null', 'incident_id', (SELECT count(*) FILTER (WHERE incident_id IS NULL) FROM features)
  UNION ALL SELECT 'ml_features', 'not_null', 'event_date', (SELECT count(*) FILTER (WHERE event_date IS NULL) FROM features)
  UNION ALL SELECT 'ml_features', 'not_null', 'high_severity_outcome',
                   (SELECT count(*) FILTER (WHERE high_severity_outcome IS NULL) FROM features)
  UNION ALL SELECT 'ml_features', 'accepted_values', 'high_severity_outcome', (SELECT n FROM bad_features))
SELECT layer, "check", column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""


def build_layer_frames(raw: DataFrame) -> dict[str, DataFrame]:
    """The three checked layers (lenient staging, cases, features) built from ``raw``."""
    staged = layers.staging(raw)
    cases = layers.injury_cases(staged)
    return {"staging": staged, "injury_cases": cases, "ml_features": layers.ml_features(cases)}


def layers_side_by_side(raw: DataFrame) -> DataFrame:
    """The checked columns of the three layers of each raw row, one struct a layer, so that one scan serves all checks."""
    staged = layers.staging(raw).withColumn("staging", _checked("staging"))
    cases = layers.injury_cases(staged, carry=["staging"]).withColumn("injury_cases", _checked("injury_cases"))
    features = layers.ml_features(cases, carry=["staging", "injury_cases"])
    return features.select("staging", "injury_cases", _checked("ml_features").alias("ml_features"))


def _checked(layer: str) -> Column:
    checks = quality.LAYER_CHECKS[layer]
    return F.struct(*dict.fromkeys([*quality.KEY_PAIR, *checks["not_null"], *checks["accepted_values"]]))


def quality_suite_of(frames: dict[str, DataFrame]) -> DataFrame:
    """Summary of all declared checks over the given layer frames, each read for itself."""
    return reduce(DataFrame.unionByName, [quality.check_summary(frames[layer].select(_checked(layer).alias(layer)), {layer: checks})
                                          for layer, checks in quality.LAYER_CHECKS.items() if layer in frames])


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven declared checks, each over its own layer, one summary row each."""
    return quality.check_summary(layers_side_by_side(read_raw_reports(spark, data_dir)), quality.LAYER_CHECKS)


def not_null_violations_of(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of the given layer frames that break a declared not-null check of their layer."""
    return reduce(DataFrame.unionByName, [quality.not_null_violations(frame, layer, quality.LAYER_CHECKS[layer]["not_null"])
                                          for layer, frame in frames.items()])


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer row that breaks a declared not-null check of its layer."""
    return quality.not_null_violations_of_layers(layers_side_by_side(read_raw_reports(spark, data_dir)),
                                                 {layer: checks["not_null"] for layer, checks in quality.LAYER_CHECKS.items()})


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values outside 0 and 1 in the case and feature layers."""
    frames = build_layer_frames(read_raw_reports(spark, data_dir))
    return (quality.accepted_value_violations(frames["injury_cases"], "injury_cases", LABEL, quality.ACCEPTED_LABELS)
            .unionByName(quality.accepted_value_violations(frames["ml_features"], "ml_features", LABEL,
                                                           quality.ACCEPTED_LABELS)))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys seen more than once."""
    return quality.duplicate_key_violations(layers.staging(read_raw_reports(spark, data_dir)))


def reused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose id occurs on more than one row."""
    return quality.reused_ids(layers.staging(read_raw_reports(spark, data_dir)))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once, identical in every column, with their number of copies."""
    return quality.exact_duplicate_rows(read_raw_reports(spark, data_dir))
