"""Report queries over a data folder, each with DuckDB SQL stating its result.

The SQL constants run over the raw table registered as ``injury_reports``
and build the case table with the same rules as the Spark layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import approx, harmonize, layers, profile, reports
from casework.plans.layers import (CASES_CTE_SQL, FEATURES_CTE_SQL, STAGED_CTE_SQL, cases_from_dir,
                                   features_from_dir)
from casework.sources.tables import read_raw_reports

# pct(a, b) in DuckDB: round(100 * a / b * 100) / 100 on doubles, NULL when b is 0.
_PCT = "round(100 * CAST({a} AS DOUBLE) / nullif({b}, 0) * 100) / 100"


def _pct(a: str, b: str) -> str:
    return _PCT.format(a=a, b=b)


def _top_sql(column: str, k: int, count_name: str = "cases", source: str = "cases", with_null: bool = False,
             cte: str = CASES_CTE_SQL) -> str:
    where = "" if with_null else f"WHERE {column} IS NOT NULL"
    return f"""
WITH {cte}
SELECT {column}, count(*) AS {count_name} FROM {source} {where}
GROUP BY {column} ORDER BY {count_name} DESC, {column} ASC NULLS LAST LIMIT {k}
"""


def _rate_sql(column: str, min_cases: int, k: int | None) -> str:
    limit = f"LIMIT {k}" if k is not None else ""
    return f"""
WITH {CASES_CTE_SQL},
g AS (SELECT {column}, count(*) AS total_cases, CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
      FROM cases WHERE {column} IS NOT NULL GROUP BY {column})
SELECT {column}, total_cases, high_severity_cases, {_pct('high_severity_cases', 'total_cases')} AS high_severity_rate
FROM g WHERE total_cases >= {min_cases}
ORDER BY high_severity_rate DESC, {column} ASC NULLS LAST {limit}
"""


TOP_STATES_SQL = _top_sql("state", 15)
TOP_EVENT_TYPES_SQL = _top_sql("event_title", 15)
TOP_BODY_PARTS_SQL = _top_sql("body_part_title", 15)
TOP_SOURCES_SQL = _top_sql("source_title", 15)
TOP_STATES_WITH_NULL_SQL = _top_sql("state", 10, with_null=True)
TOP_NATURES_SQL = _top_sql("nature_title", 30, count_name="count", source="features", cte=FEATURES_CTE_SQL)
HIGH_SEVERITY_BY_EVENT_TYPE_SQL = _rate_sql("event_title", 100, 15)
HIGH_SEVERITY_BY_BODY_PART_SQL = _rate_sql("body_part_title", 100, 15)
HIGH_SEVERITY_RATE_BY_NAICS_SECTOR_SQL = _rate_sql("naics_2_digit", 0, None)

HIGH_SEVERITY_RATE_BY_STATE_YEAR_SQL = f"""
WITH {CASES_CTE_SQL},
g AS (SELECT state, event_year, count(*) AS total_cases, CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
      FROM cases WHERE state IS NOT NULL AND event_year IS NOT NULL GROUP BY state, event_year)
SELECT state, event_year, total_cases, high_severity_cases,
       {_pct('high_severity_cases', 'total_cases')} AS high_severity_rate
FROM g ORDER BY state, event_year
"""

ROW_COUNT_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT 'injury_reports' AS layer, (SELECT count(*) FROM injury_reports) AS rows
UNION ALL SELECT 'injury_cases', (SELECT count(*) FROM cases)
"""

TARGET_COUNTS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT high_severity_outcome, count(*) AS cases FROM cases GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TARGET_DISTRIBUTION_SQL = f"""
WITH {CASES_CTE_SQL},
g AS (SELECT high_severity_outcome, count(*) AS cases FROM cases GROUP BY 1)
SELECT high_severity_outcome, cases, {_pct('cases', '(SELECT sum(cases) FROM g)')} AS percentage
FROM g ORDER BY 1 NULLS LAST
"""

TARGET_VALUE_COUNTS_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT high_severity_outcome, count(*) AS count FROM features GROUP BY 1
ORDER BY count DESC, high_severity_outcome ASC NULLS LAST
"""

TARGET_PROPORTIONS_SQL = f"""
WITH {FEATURES_CTE_SQL},
g AS (SELECT high_severity_outcome, count(*) AS n FROM features WHERE high_severity_outcome IS NOT NULL GROUP BY 1)
SELECT high_severity_outcome, CAST(n AS DOUBLE) / (SELECT sum(n) FROM g) AS proportion
FROM g ORDER BY proportion DESC, high_severity_outcome
"""

CASES_BY_YEAR_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT event_year, count(*) AS cases FROM cases GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DATE_RANGE_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT min(event_date) AS min_event_date, max(event_date) AS max_event_date, count(*) AS total_cases FROM cases
"""

RAW_DATE_RANGE_SQL = """
WITH d AS (SELECT CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN TRY_CAST(trim(event_date) AS DATE) END AS event_date FROM injury_reports)
SELECT min(event_date) AS min_event_date, max(event_date) AS max_event_date FROM d
"""

OUTCOME_TOTALS_SQL = """
SELECT coalesce(sum(coalesce(hospitalized, 0)), 0)::DOUBLE AS total_hospitalized,
       coalesce(sum(coalesce(amputation, 0)), 0)::DOUBLE AS total_amputations,
       coalesce(sum(coalesce(loss_of_eye, 0)), 0)::DOUBLE AS total_loss_of_eye
FROM injury_reports
"""

MISSING_VALUES_SQL = f"""
WITH {CASES_CTE_SQL},
m AS (UNPIVOT (SELECT {', '.join(f'count_if({c} IS NULL) AS {c}' for c in
      ['incident_id', 'event_date', 'event_year', 'event_month', 'event_day_of_week', 'employer', 'city',
       'state', 'zip_code', 'latitude', 'longitude', 'primary_naics', 'naics_2_digit', 'naics_3_digit',
       'hospitalized_count', 'amputation_count', 'loss_of_eye_count', 'high_severity_outcome', 'nature_title',
       'body_part_title', 'event_title', 'source_title', 'secondary_source_title', 'final_narrative'])}
      FROM cases) ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       {_pct('missing_count', '(SELECT count(*) FROM cases)')} AS missing_percentage
FROM m ORDER BY missing_percentage DESC NULLS LAST, column_name
"""

TOP_EVENT_TYPES_PER_STATE_SQL = f"""
WITH {CASES_CTE_SQL},
g AS (SELECT state, event_title, count(*) AS cases FROM cases
      WHERE state IS NOT NULL AND event_title IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY cases DESC, event_title) AS INTEGER) AS rank FROM g)
SELECT state, rank, event_title, cases FROM r WHERE rank <= 3 ORDER BY state, rank
"""

TOP_EMPLOYERS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT employer, count(*) AS cases, CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
FROM cases WHERE employer IS NOT NULL GROUP BY 1 ORDER BY cases DESC, employer LIMIT 15
"""

REPEAT_INJURY_EMPLOYERS_SQL = f"""
WITH {CASES_CTE_SQL},
c AS (SELECT DISTINCT * FROM cases WHERE high_severity_outcome = 1 AND event_date IS NOT NULL),
d AS (SELECT lower(trim(employer)) AS employer, event_date, count(*) AS n FROM c WHERE trim(employer) <> '' GROUP BY 1, 2),
y AS (SELECT a.employer, a.event_date, any_value(a.n) AS n, sum(b.n) AS held FROM d a JOIN d b
      ON a.employer = b.employer AND b.event_date BETWEEN a.event_date AND a.event_date + 364 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY employer ORDER BY held DESC, event_date) AS place,
             sum(n) OVER (PARTITION BY employer) AS cases FROM y)
SELECT employer, CAST(cases AS BIGINT) AS cases, CAST(held AS BIGINT) AS most_in_year, event_date AS year_start
FROM r WHERE place = 1 AND held >= 2
"""

LEAKAGE_COUNTS_SQL = f"""
WITH {FEATURES_CTE_SQL}
SELECT nature_title, high_severity_outcome, count(*) AS count FROM features
WHERE regexp_matches(nature_title, 'amput|eye', 'i') AND high_severity_outcome IS NOT NULL
GROUP BY 1, 2 ORDER BY count DESC, nature_title, high_severity_outcome
"""

NARRATIVE_KEYWORD_COUNTS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT high_severity_outcome,
       coalesce(regexp_matches(coalesce(final_narrative, ''), 'amput|eye', 'i'), false) AS mentions,
       count(*) AS rows
FROM cases WHERE event_year IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PREVIEW_ROWS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT * FROM cases ORDER BY ALL ASC NULLS LAST LIMIT 5
"""

MONTHLY_CASE_TREND_SQL = f"""
WITH {CASES_CTE_SQL},
m AS (SELECT date_trunc('month', event_date)::DATE AS month, count(*) AS cases,
             CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
      FROM cases WHERE event_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m)::TIMESTAMP, (SELECT max(month) FROM m)::TIMESTAMP,
                                           INTERVAL 1 MONTH)) AS DATE) AS month),
f AS (SELECT cal.month, coalesce(m.cases, 0)::BIGINT AS cases, coalesce(m.high_severity_cases, 0)::BIGINT AS high_severity_cases
      FROM cal LEFT JOIN m USING (month)),
r AS (SELECT *, CAST(sum(cases) OVER w AS BIGINT) AS rolling_12_cases,
             CAST(sum(high_severity_cases) OVER w AS BIGINT) AS rolling_12_high
      FROM f WINDOW w AS (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT month, cases, high_severity_cases, rolling_12_cases, rolling_12_high,
       {_pct('rolling_12_high', 'rolling_12_cases')} AS rolling_12_rate
FROM r ORDER BY month
"""

CASES_ROLLUP_STATE_YEAR_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT CASE grouping(state, event_year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, event_year, count(*) AS cases, CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
FROM cases GROUP BY ROLLUP (state, event_year)
ORDER BY level, state NULLS LAST, event_year NULLS LAST
"""

GEO_GRID_COUNTS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT CAST(floor(latitude) AS BIGINT) AS cell_lat, CAST(floor(longitude) AS BIGINT) AS cell_lon,
       count(*) AS cases, CAST(sum(high_severity_outcome) AS BIGINT) AS high_severity_cases
FROM cases
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2 ORDER BY 1, 2
"""

INVALID_COORDINATES_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT incident_id, event_date, state, latitude, longitude FROM cases
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0))
"""

TITLE_FIRST_SEEN_SQL = f"""
WITH {CASES_CTE_SQL},
s AS (SELECT 'nature' AS code_system, nature_title AS title, event_year FROM cases
      UNION ALL SELECT 'body_part', body_part_title, event_year FROM cases
      UNION ALL SELECT 'event', event_title, event_year FROM cases
      UNION ALL SELECT 'source', source_title, event_year FROM cases
      UNION ALL SELECT 'secondary_source', secondary_source_title, event_year FROM cases)
SELECT code_system, title, min(event_year) AS first_year, max(event_year) AS last_year, count(*) AS rows
FROM s WHERE title IS NOT NULL AND event_year IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

TITLE_VARIANTS_BY_CODE_SQL = f"""
WITH {STAGED_CTE_SQL},
s AS (SELECT 'nature' AS code_system, nature_code AS code, nature_title AS title, year(event_date) AS y FROM staged
      UNION ALL SELECT 'body_part', body_part_code, body_part_title, year(event_date) FROM staged
      UNION ALL SELECT 'event', event_code, event_title, year(event_date) FROM staged
      UNION ALL SELECT 'source', source_code, source_title, year(event_date) FROM staged)
SELECT code_system, CAST(code AS BIGINT) AS code, title,
       count(*) FILTER (WHERE y < 2024) AS before_2024, count(*) FILTER (WHERE y >= 2024) AS from_2024
FROM s GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
"""

TABLE_PROFILE_SQL = """
WITH c AS (SELECT column_index AS position, column_name, lower(data_type) AS data_type
           FROM duckdb_columns() WHERE table_name = 'injury_reports'),
n AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM injury_reports) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'varchar' THEN 'string' ELSE c.data_type END AS data_type,
       CAST(n.non_null_count AS BIGINT) AS non_null_count,
       (SELECT count(*) FROM injury_reports) AS total_rows
FROM c JOIN n USING (column_name) ORDER BY position
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw table and of the case table built from it."""
    raw = read_raw_reports(spark, data_dir)
    cases = layers.injury_cases(layers.staging(raw))
    return (reports.row_count(raw).select(F.lit("injury_reports").alias("layer"), "rows")
            .unionByName(reports.row_count(cases).select(F.lit("injury_cases").alias("layer"), "rows")))


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per label value."""
    return reports.label_counts(cases_from_dir(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per label value with rounded percentages."""
    return reports.target_distribution(cases_from_dir(spark, data_dir))


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per label value, NULL counted, largest first."""
    return reports.target_value_counts(features_from_dir(spark, data_dir))


def target_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded label shares among feature rows with a label."""
    return reports.target_proportions(features_from_dir(spark, data_dir))


def cases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per event year."""
    return reports.cases_by_year(cases_from_dir(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event date and the case total."""
    return reports.date_range(cases_from_dir(spark, data_dir))


def raw_date_range(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Date range of the raw date text by a plain cast (or by ``fmt``)."""
    return profile.raw_date_range(read_raw_reports(spark, data_dir), fmt)


def outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the three outcome counts over raw reports."""
    return reports.outcome_totals(read_raw_reports(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts and percentages of the case table's columns."""
    return profile.missing_values(cases_from_dir(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and non-NULL counts of the raw table."""
    return profile.table_profile(read_raw_reports(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Most frequent non-NULL states."""
    return reports.top_k(cases_from_dir(spark, data_dir), "state", k)


def top_event_types(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Most frequent non-NULL event titles."""
    return reports.top_k(cases_from_dir(spark, data_dir), "event_title", k)


def top_body_parts(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Most frequent non-NULL body part titles."""
    return reports.top_k(cases_from_dir(spark, data_dir), "body_part_title", k)


def top_sources(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Most frequent non-NULL source titles."""
    return reports.top_k(cases_from_dir(spark, data_dir), "source_title", k)


def top_states_with_null(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most frequent states with a missing state as its own group."""
    return reports.top_k(cases_from_dir(spark, data_dir), "state", k, include_null=True)


def top_natures(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Most frequent non-NULL nature titles of the feature table."""
    return reports.top_k(features_from_dir(spark, data_dir), "nature_title", k, count_name="count")


def high_severity_by_event_type(spark: SparkSession, data_dir: str, min_cases: int = 100,
                                k: int = 15) -> DataFrame:
    """Highest high-severity rates per event title with enough cases."""
    return reports.severity_rate(cases_from_dir(spark, data_dir), "event_title", min_cases, k)


def high_severity_by_body_part(spark: SparkSession, data_dir: str, min_cases: int = 100,
                               k: int = 15) -> DataFrame:
    """Highest high-severity rates per body part title with enough cases."""
    return reports.severity_rate(cases_from_dir(spark, data_dir), "body_part_title", min_cases, k)


def high_severity_rate_by_naics_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-severity rate of every two-digit industry sector."""
    return reports.severity_rate(cases_from_dir(spark, data_dir), "naics_2_digit")


def high_severity_rate_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-severity rate per state and event year."""
    return reports.severity_rate_by_state_year(cases_from_dir(spark, data_dir))


def top_event_types_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The most frequent event titles within each state."""
    return reports.top_per_group(cases_from_dir(spark, data_dir), "state", "event_title", k)


def top_employers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Employers with most reports."""
    return reports.top_employers(cases_from_dir(spark, data_dir), k)


def repeat_injury_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers with two or more high-severity cases within a year, with their worst year."""
    return reports.repeat_injury_employers(cases_from_dir(spark, data_dir))


def leakage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts of nature titles that name an outcome word."""
    return reports.leakage_counts(layers.keyword_flags(features_from_dir(spark, data_dir)))


def narrative_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and whether the narrative names an outcome word."""
    return reports.narrative_keyword_counts(layers.ml_features_filled(cases_from_dir(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """First case rows in key order."""
    return reports.preview_rows(cases_from_dir(spark, data_dir), n, columns)


def monthly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cases with trailing twelve-month totals."""
    return reports.monthly_case_trend(cases_from_dir(spark, data_dir))


def cases_rollup_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case counts per state and year with subtotals and a grand total."""
    return reports.cases_rollup_state_year(cases_from_dir(spark, data_dir))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per one-degree geocode cell."""
    return reports.geo_grid_counts(cases_from_dir(spark, data_dir))


def invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with an out-of-range or placeholder geocode."""
    return reports.invalid_coordinates(cases_from_dir(spark, data_dir))


def title_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year of every title text."""
    return reports.title_first_seen(cases_from_dir(spark, data_dir))


def title_variants_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title texts per classification code before and from 2024."""
    return profile.title_variants_by_code(layers.staging(read_raw_reports(spark, data_dir)))


def approx_distinct_employers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employer names per state (NULL state as a group)."""
    return approx.approx_distinct_by_group(cases_from_dir(spark, data_dir), "state", "employer")


def approx_top_employers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Employers filing at least ``min_share`` of all reports, with their report counts."""
    return approx.frequent_values(cases_from_dir(spark, data_dir), "employer", min_share)


def title_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical title per classification code for every title text seen (before and from 2024)."""
    return harmonize.title_mapping(layers.staging(read_raw_reports(spark, data_dir)))


HARMONIZED_SEVERITY_BY_EVENT_TYPE_SQL = f"""
WITH {STAGED_CTE_SQL},
c AS (SELECT event_code AS code, event_title AS title,
             count(*) FILTER (WHERE year(event_date) < 2024) AS rows_before, count(*) AS n
      FROM staged WHERE event_title IS NOT NULL GROUP BY 1, 2),
m AS (SELECT code, title,
             CASE WHEN code IS NULL THEN trim(title)
                  ELSE first_value(CASE WHEN rows_before > 0 THEN title ELSE trim(title) END)
                       OVER (PARTITION BY code ORDER BY rows_before DESC, n DESC, title) END AS canonical
      FROM c),
h AS (SELECT coalesce(m.canonical, s.event_title) AS event_title,
             CASE WHEN s.amputation_count > 0 OR s.loss_of_eye_count > 0 THEN 1 ELSE 0 END AS label
      FROM staged s LEFT JOIN m ON s.event_code IS NOT DISTINCT FROM m.code AND s.event_title = m.title),
g AS (SELECT event_title, count(*) AS total_cases, CAST(sum(label) AS BIGINT) AS high_severity_cases
      FROM h WHERE event_title IS NOT NULL GROUP BY 1)
SELECT event_title, total_cases, high_severity_cases,
       {_pct('high_severity_cases', 'total_cases')} AS high_severity_rate
FROM g WHERE total_cases >= 100 ORDER BY high_severity_rate DESC, event_title LIMIT 15
"""


def harmonized_severity_by_event_type(spark: SparkSession, data_dir: str, min_cases: int = 100,
                                      k: int = 15) -> DataFrame:
    """Highest high-severity rates per event title after mapping recoded titles to their canonical title.

    From 2024 on the same event category appears under reworded, re-spaced or
    re-cased titles; joining each (code, title) to its canonical title first
    puts those cases back into one group per category.
    """
    staged = layers.staging(read_raw_reports(spark, data_dir))
    mapping = harmonize.title_mapping(staged)
    cases = layers.injury_cases(harmonize.harmonize_titles(staged, mapping, systems=["event"]))
    return reports.severity_rate(cases, "event_title", min_cases, k)


APPROX_TOP_EMPLOYERS_SQL = f"""
WITH {CASES_CTE_SQL},
g AS (SELECT employer, count(*) AS cases_estimate FROM cases WHERE employer IS NOT NULL GROUP BY 1)
SELECT employer, cases_estimate FROM g WHERE cases_estimate * 100 >= (SELECT count(*) FROM cases)
ORDER BY cases_estimate DESC, employer
"""

_TITLE_PAIRS = " UNION ALL ".join(
    f"SELECT '{name}' AS code_system, CAST({code} AS BIGINT) AS code, {title} AS title, year(event_date) AS y "
    f"FROM staged" for name, code, title in harmonize.HARMONIZED_SYSTEMS)

TITLE_HARMONIZATION_SQL = f"""
WITH {STAGED_CTE_SQL},
s AS ({_TITLE_PAIRS}),
c AS (SELECT code_system, code, title, count(*) FILTER (WHERE y < 2024) AS rows_before, count(*) AS n
      FROM s WHERE title IS NOT NULL GROUP BY 1, 2, 3)
SELECT code_system, code, title,
       CASE WHEN code IS NULL THEN trim(title)
            ELSE first_value(CASE WHEN rows_before > 0 THEN title ELSE trim(title) END)
                 OVER (PARTITION BY code_system, code ORDER BY rows_before DESC, n DESC, title) END AS canonical_title,
       rows_before, n - rows_before AS rows_from
FROM c ORDER BY code_system, code NULLS LAST, title
"""


_EMPLOYER_KEY_SQL = "lower(trim(employer))"
_EMPLOYER_KEY_SQL = f"regexp_replace({_EMPLOYER_KEY_SQL}, '[.,''’]', '', 'g')"
_EMPLOYER_KEY_SQL = f"regexp_replace({_EMPLOYER_KEY_SQL}, '\\s+', ' ', 'g')"
for _short, _full in harmonize.EMPLOYER_ABBREVIATIONS.items():
    _EMPLOYER_KEY_SQL = f"regexp_replace({_EMPLOYER_KEY_SQL}, '\\b{_short}\\b', '{_full}', 'g')"
_EMPLOYER_KEY_SQL = ("trim(regexp_replace(" + _EMPLOYER_KEY_SQL + ", '( (" + "|".join(harmonize.LEGAL_FORM_WORDS)
                     + "))+$', ''))")

EMPLOYER_NAME_HARMONIZATION_SQL = f"""
WITH {CASES_CTE_SQL},
v AS (SELECT employer, {_EMPLOYER_KEY_SQL} AS employer_key, count(*) AS rows,
             CAST(sum(high_severity_outcome) AS BIGINT) AS high
      FROM cases WHERE employer IS NOT NULL GROUP BY 1, 2)
SELECT employer, employer_key,
       first_value(employer) OVER (PARTITION BY employer_key ORDER BY rows DESC, employer) AS canonical_employer,
       rows, high AS high_severity_cases
FROM v
"""

HARMONIZED_TOP_EMPLOYERS_SQL = f"""
WITH {CASES_CTE_SQL},
v AS (SELECT employer, {_EMPLOYER_KEY_SQL} AS employer_key, count(*) AS rows,
             sum(high_severity_outcome) AS high
      FROM cases WHERE employer IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, first_value(employer) OVER (PARTITION BY employer_key ORDER BY rows DESC, employer) AS canonical FROM v)
SELECT min(canonical) AS employer, sum(rows) AS cases, CAST(sum(high) AS BIGINT) AS high_severity_cases,
       count(*) AS spellings
FROM c GROUP BY employer_key ORDER BY cases DESC, employer LIMIT 15
"""


def employer_name_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employer spelling with its matching key, canonical spelling and report counts."""
    return (harmonize.employer_variants(cases_from_dir(spark, data_dir))
            .select("employer", "employer_key", "canonical_employer", "rows",
                    F.col("high").alias("high_severity_cases")))


def harmonized_top_employers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Employers with most reports after merging case, space, punctuation and legal-form variants."""
    return harmonize.harmonized_top_employers(cases_from_dir(spark, data_dir), k)
