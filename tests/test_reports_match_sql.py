"""Every report and layer query equals its reference SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from casework.plans import jobs as J
from casework.plans import layers as L
from casework.plans import reports as R
from tests.conftest import assert_same

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (L.staging, L.STAGING_SQL, False),
    (L.injury_cases, L.INJURY_CASES_SQL, False),
    (L.ml_features_filled, L.ML_FEATURES_FILLED_SQL, False),
    (L.keyword_flag, L.KEYWORD_FLAG_SQL, False),
    (L.training_frame, L.TRAINING_FRAME_SQL, False),
    (L.ml_features, L.ML_FEATURES_SQL, False),
    (L.quarantine_bad_dates, L.QUARANTINE_BAD_DATES_SQL, False),
    (R.row_count, R.ROW_COUNT_SQL, False),
    (R.target_counts, R.TARGET_COUNTS_SQL, True),
    (R.target_distribution, R.TARGET_DISTRIBUTION_SQL, True),
    (R.target_value_counts, R.TARGET_VALUE_COUNTS_SQL, True),
    (R.target_proportions, R.TARGET_PROPORTIONS_SQL, True),
    (R.cases_by_year, R.CASES_BY_YEAR_SQL, True),
    (R.date_range, R.DATE_RANGE_SQL, True),
    (R.raw_date_range, R.RAW_DATE_RANGE_SQL, True),
    (R.outcome_totals, R.OUTCOME_TOTALS_SQL, True),
    (R.missing_values, R.MISSING_VALUES_SQL, True),
    (R.table_profile, R.TABLE_PROFILE_SQL, True),
    (R.top_states, R.TOP_STATES_SQL, True),
    (R.top_event_types, R.TOP_EVENT_TYPES_SQL, True),
    (R.top_body_parts, R.TOP_BODY_PARTS_SQL, True),
    (R.top_sources, R.TOP_SOURCES_SQL, True),
    (R.top_states_with_null, R.TOP_STATES_WITH_NULL_SQL, True),
    (R.top_natures, R.TOP_NATURES_SQL, True),
    (R.high_severity_by_event_type, R.HIGH_SEVERITY_BY_EVENT_TYPE_SQL, True),
    (R.high_severity_by_body_part, R.HIGH_SEVERITY_BY_BODY_PART_SQL, True),
    (R.high_severity_rate_by_naics_sector, R.HIGH_SEVERITY_RATE_BY_NAICS_SECTOR_SQL, True),
    (R.high_severity_rate_by_state_year, R.HIGH_SEVERITY_RATE_BY_STATE_YEAR_SQL, False),
    (R.top_event_types_per_state, R.TOP_EVENT_TYPES_PER_STATE_SQL, True),
    (R.top_employers, R.TOP_EMPLOYERS_SQL, True),
    (R.repeat_injury_employers, R.REPEAT_INJURY_EMPLOYERS_SQL, False),
    (R.leakage_counts, R.LEAKAGE_COUNTS_SQL, True),
    (R.narrative_keyword_counts, R.NARRATIVE_KEYWORD_COUNTS_SQL, False),
    (R.preview_rows, R.PREVIEW_ROWS_SQL, True),
    (R.monthly_case_trend, R.MONTHLY_CASE_TREND_SQL, True),
    (R.cases_rollup_state_year, R.CASES_ROLLUP_STATE_YEAR_SQL, False),
    (R.geo_grid_counts, R.GEO_GRID_COUNTS_SQL, False),
    (R.invalid_coordinates, R.INVALID_COORDINATES_SQL, False),
    (R.title_first_seen, R.TITLE_FIRST_SEEN_SQL, False),
    (R.title_variants_by_code, R.TITLE_VARIANTS_BY_CODE_SQL, False),
    (R.harmonized_severity_by_event_type, R.HARMONIZED_SEVERITY_BY_EVENT_TYPE_SQL, True),
    (R.approx_top_employers, R.APPROX_TOP_EMPLOYERS_SQL, True),
    (R.title_harmonization, R.TITLE_HARMONIZATION_SQL, False),
    (J.validated_build, J.VALIDATED_BUILD_SQL, False),
    (J.eda_reports, J.EDA_REPORTS_SQL, False),
    (R.employer_name_harmonization, R.EMPLOYER_NAME_HARMONIZATION_SQL, False),
    (R.harmonized_top_employers, R.HARMONIZED_TOP_EMPLOYERS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, query, sql, ordered):
    assert_same(query(spark, sf_mid), sf_mid, sql, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, query, sql, ordered):
    assert_same(query(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_raw_date_range_with_a_format_follows_the_staging_rule(spark, sf_mid):
    from casework.operators import layers as ops
    from casework.sources.tables import read_raw_reports
    got = R.raw_date_range(spark, sf_mid, "M/d/yyyy").first()
    staged = ops.staging(read_raw_reports(spark, sf_mid)).agg({"event_date": "min"}).first()[0]
    assert got.min_event_date == staged and got.max_event_date is not None
    plain = R.raw_date_range(spark, sf_mid).first()
    assert plain.min_event_date is not None


def test_preview_rows_can_narrow_columns(spark, sf_mid):
    full = R.preview_rows(spark, sf_mid, n=3).collect()
    narrow = R.preview_rows(spark, sf_mid, n=3, columns=["incident_id", "event_date"]).collect()
    assert [(r.incident_id, r.event_date) for r in full] == [tuple(r) for r in narrow]
