"""Plan shape (pruning, pushdown, shuffles) and approximate answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from casework.operators import harmonize, layers
from casework.plans import reports as R
from casework.plans.layers import cases_from_dir
from casework.sources.tables import read_raw_reports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_need_no_shuffle(spark, sf_mid):
    plan = physical_plan(layers.ml_features_filled(cases_from_dir(spark, sf_mid)))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_only_needed_columns_and_push_filters(spark, sf_mid):
    plan = physical_plan(R.high_severity_by_event_type(spark, sf_mid))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "[amputation" in scan and "event_title" in scan and "loss_of_eye" in scan
    assert "final_narrative" not in scan and "employer" not in scan
    assert "isnotnull(event_title" in scan
    assert "partial_count" in plan


def test_profiles_scan_once(spark, sf_mid):
    plan = physical_plan(R.missing_values(spark, sf_mid))
    assert plan.count("FileScan parquet") == 1


def test_distinct_employer_estimates_within_five_percent(spark, sf_mid):
    cases = cases_from_dir(spark, sf_mid)
    exact = {r.state: r.n for r in cases.groupBy("state").agg(F.countDistinct("employer").alias("n")).collect()}
    got = {r.state: r.distinct_employers for r in R.approx_distinct_employers_by_state(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, state


def test_top_employers_cover_every_frequent_employer(spark, odd_dir):
    cases = cases_from_dir(spark, odd_dir)
    n = cases.count()
    counts = {r.employer: r.c for r in cases.where("employer IS NOT NULL").groupBy("employer")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.employer: r.cases_estimate for r in R.approx_top_employers(spark, odd_dir).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[e] >= 0.009 * n and abs(got[e] - counts[e]) <= 0.001 * n for e in got)


def test_title_mapping_is_one_canonical_title_per_code(spark, sf_mid):
    staged = layers.staging(read_raw_reports(spark, sf_mid))
    mapping = harmonize.title_mapping(staged)
    per_code = (mapping.where("code IS NOT NULL").groupBy("code_system", "code")
                .agg(F.countDistinct("canonical_title").alias("n")).where("n > 1"))
    assert per_code.count() == 0
    recoded = mapping.where("rows_before = 0 AND code IS NOT NULL").join(
        mapping.where("rows_before > 0").select("code_system", "code").distinct(), ["code_system", "code"])
    assert recoded.where("title = canonical_title").count() == 0
    harmonized = harmonize.harmonize_titles(staged, mapping)
    assert harmonized.count() == staged.count()


def test_check_suite_shares_scans_across_layers(spark, sf_mid):
    from casework.plans import quality as Q
    assert physical_plan(Q.quality_suite(spark, sf_mid)).count("FileScan parquet") <= 2
    assert physical_plan(Q.not_null_violations(spark, sf_mid)).count("FileScan parquet") == 1
