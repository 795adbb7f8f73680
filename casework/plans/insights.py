"""Deeper looks at the cases of a data folder: rare categories, code combinations, waiting times and recodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.functions.columns import severity_label
from casework.operators import combinations, hot_spots, layers, recoding, shrinkage, survival
from casework.plans.layers import CASES_CTE_SQL, STAGED_CTE_SQL, cases_from_dir
from casework.schemas import LABEL
from casework.sources.tables import read_raw_reports

RATE_COLUMNS = ["event_title", "body_part_title", "source_title", "naics_3_digit"]

TIME_TO_NEXT_SEVERE_INJURY_SQL = f"""
WITH {CASES_CTE_SQL},
injuries AS (SELECT DISTINCT naics_2_digit, lower(trim(employer)) AS employer, event_date FROM cases
             WHERE high_severity_outcome = 1 AND event_date IS NOT NULL AND naics_2_digit IS NOT NULL AND trim(employer) != ''),
waits AS (SELECT naics_2_digit, event_date, lead(event_date) OVER (PARTITION BY naics_2_digit, employer ORDER BY event_date) AS following
          FROM injuries),
lengths AS (SELECT naics_2_digit, following IS NOT NULL AS ended,
                   CAST(coalesce(following, (SELECT max(event_date) FROM cases)) - event_date AS BIGINT) AS days FROM waits),
ends AS (SELECT naics_2_digit, days, count(*) AS injuries FROM lengths WHERE ended GROUP BY ALL),
risks AS (SELECT e.*, (SELECT count(*) FROM lengths l WHERE l.naics_2_digit = e.naics_2_digit AND l.days >= e.days) AS at_risk FROM ends e)
SELECT naics_2_digit, days, at_risk, injuries,
       product(1 - injuries / at_risk) OVER (PARTITION BY naics_2_digit ORDER BY days) AS survival
FROM risks
"""

_FIXED = {"event_code": 1, "source_code": 2, "nature_code": 4, "body_part_code": 8}
_CODES = ", ".join(_FIXED)

SEVERITY_CODE_COMBINATIONS_SQL = f"""
WITH {STAGED_CTE_SQL},
sets AS (SELECT {_CODES}, CAST(amputation_count > 0 OR loss_of_eye_count > 0 AS BIGINT) AS severe FROM staged),
parts AS (SELECT fixed, {", ".join(f"CASE WHEN fixed & {bit} > 0 THEN {c} END AS {c}" for c, bit in _FIXED.items())}, severe
          FROM sets, range(16) masks(fixed) WHERE {" AND ".join(f"(fixed & {bit} = 0 OR {c} IS NOT NULL)" for c, bit in _FIXED.items())}),
counted AS (SELECT fixed, {_CODES}, count(*) AS cases, CAST(sum(severe) AS BIGINT) AS severe FROM parts GROUP BY ALL),
everything AS (SELECT cases AS all_cases, severe AS all_severe FROM counted WHERE fixed = 0)
SELECT {_CODES}, cases, severe AS high_severity_cases, severe / cases / (all_severe / all_cases) AS lift
FROM counted w, everything
WHERE fixed > 0 AND cases >= 0.001 * all_cases AND NOT EXISTS (
    SELECT 1 FROM counted p WHERE bit_count(w.fixed) = bit_count(p.fixed) + 1 AND w.fixed & p.fixed = p.fixed
    AND w.severe * p.cases <= p.severe * w.cases
    AND {" AND ".join(f"(p.fixed & {bit} = 0 OR p.{c} = w.{c})" for c, bit in _FIXED.items())})
"""


def time_to_next_severe_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry sector, the share of employers still without another severe injury after each number of days."""
    return survival.time_to_next_injury(cases_from_dir(spark, data_dir))


def severity_code_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of event, source, nature and body part that are severe more often than any part of them explains."""
    staged = layers.staging(read_raw_reports(spark, data_dir))
    return combinations.severe_combinations(staged.withColumn(LABEL, severity_label("amputation_count", "loss_of_eye_count")), LABEL)


def shrunken_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate with a 95 % interval for every event, body part, source and industry group, however rare."""
    return shrinkage.shrunken_rates(cases_from_dir(spark, data_dir), RATE_COLUMNS)


def title_recoding_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months from which on each classification title was used more or less for its code."""
    return recoding.title_breaks(layers.staging(read_raw_reports(spark, data_dir)))


def incident_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of any shape where reported incidents lie close together, with their case and high-severity counts."""
    return hot_spots.hot_spots(cases_from_dir(spark, data_dir))
