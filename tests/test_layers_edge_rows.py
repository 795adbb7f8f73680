"""Layer rules on hand-made edge rows: dates, weekday, prefixes, label, split, keyword flag and checks."""

from __future__ import annotations

import datetime as dt

import pytest
from casework.operators import layers, quality
from casework.plans.jobs import validated_build_job
from casework.plans.quality import quality_suite_of
from tests.rows import edge_table

EXPECTED = [
    # date, weekday (Sunday 0), naics 2, naics 3, label, split, keyword
    (dt.date(2015, 1, 1), 4, "23", "236", 0, "train", False),
    (dt.date(2022, 12, 31), 6, "31", "311", 1, "train", True),
    (dt.date(2023, 1, 1), 0, None, None, 0, "validation", False),
    (dt.date(2023, 12, 31), 0, "48", "48-", 1, "validation", True),
    (dt.date(2024, 1, 1), 1, "23", "23", 1, "test", True),
    (dt.date(2024, 2, 29), 4, "72", "722", 0, "test", True),
    (dt.date(2024, 2, 29), 4, "72", "722", 0, "test", False),
    (None, None, "23", "236", 0, None, False),
    (None, None, "23", "236", 1, None, True),
]


def test_counts_are_filled_and_ids_are_plain_text(spark):
    staged = layers.staging(edge_table(spark))
    row = staged.where("incident_id = '3' AND event_date = DATE'2023-01-01'").first()
    assert (row.hospitalized_count, row.amputation_count, row.loss_of_eye_count) == (0.0, 0.0, 0.0)
    assert staged.columns[-3:] == ["hospitalized_count", "amputation_count", "loss_of_eye_count"]


def test_strict_staging_fails_on_impossible_date_and_drops_null_dates(spark):
    raw = edge_table(spark)
    with pytest.raises(Exception, match="unreadable event date"):
        layers.staging_strict(raw).collect()
    clean = raw.where("id IS NULL OR id <> 6")
    assert layers.staging_strict(clean).count() == 7


def test_quarantine_splits_rows_exactly(spark):
    raw = edge_table(spark)
    bad = layers.quarantine_bad_dates(raw)
    assert [r.id for r in bad.collect()] == [6]
    assert layers.without_bad_dates(raw).count() + bad.count() == raw.count()


def test_filled_features_use_unknown_and_drop_rows_without_year(spark):
    filled = layers.ml_features_filled(layers.injury_cases(layers.staging(edge_table(spark))))
    assert filled.count() == 7
    row = filled.where("incident_id = '3' AND event_date = DATE'2023-01-01'").first()
    assert (row.naics_2_digit, row.nature_title, row.final_narrative) == ("Unknown", "Unknown", "")


def test_checks_find_the_planted_violations(spark):
    raw = edge_table(spark)
    staged = layers.staging(raw)
    nulls = quality.not_null_violations(staged, "staging", ["incident_id", "event_date"]).collect()
    assert sorted(r.column_name for r in nulls) == ["event_date", "event_date", "incident_id"]
    dups = quality.duplicate_key_violations(staged).collect()
    assert [(r.incident_id, r.event_date, r.row_count) for r in dups] == [("5", dt.date(2024, 2, 29), 2)]
    reused = quality.reused_ids(staged).collect()
    assert sorted(r.incident_id for r in reused) == ["3", "3", "5", "5"]
    cases = layers.injury_cases(staged)
    frames = {"staging": staged, "injury_cases": cases, "ml_features": layers.ml_features(cases)}
    suite = {(r.layer, r.check, r.column_name): r.failures for r in quality_suite_of(frames).collect()}
    assert len(suite) == 11
    assert suite[("staging", "not_null", "incident_id")] == 1
    assert suite[("staging", "not_null", "event_date")] == 2
    assert suite[("staging", "unique_combination", "incident_id, event_date")] == 1
    assert suite[("injury_cases", "accepted_values", "high_severity_outcome")] == 0


def test_accepted_values_catch_labels_outside_zero_and_one(spark):
    cases = layers.injury_cases(layers.staging(edge_table(spark)))
    broken = cases.withColumn("high_severity_outcome", cases.high_severity_outcome * 2)
    got = quality.accepted_value_violations(broken, "injury_cases", "high_severity_outcome", [0, 1]).collect()
    assert [(r.value, r.row_count) for r in got] == [(2, 4)]


def test_validated_build_stops_at_staging_and_keeps_features(spark, tmp_path):
    features = str(tmp_path / "features")
    status = validated_build_job(edge_table(spark), features, str(tmp_path / "report")).collect()
    assert [(r.layer, r.status, r.rows) for r in status] == [
        ("staging", "fail", 9), ("injury_cases", "skipped", None), ("ml_features", "skipped", None)]
    assert not (tmp_path / "features").exists()
    assert (tmp_path / "report" / "staging_violations").exists()


def test_validated_build_writes_features_when_clean(spark, tmp_path):
    raw = edge_table(spark).where("id IS NOT NULL AND id NOT IN (5, 6)")
    features = str(tmp_path / "features")
    status = validated_build_job(raw, features, str(tmp_path / "report")).collect()
    assert [r.status for r in status] == ["pass", "pass", "pass"]
    stored = spark.read.parquet(features)
    assert stored.count() == 5
    assert sorted(p.name for p in (tmp_path / "features").iterdir() if p.name.startswith("event_year="))


def test_materialize_as_view_or_table(spark, tmp_path):
    from casework.sources.tables import materialize
    staged = layers.staging(edge_table(spark))
    view = materialize(staged, "staging_edge_rows")
    assert spark.table("staging_edge_rows").count() == view.count() == 9
    table = materialize(staged, "staging_edge_rows", "table", str(tmp_path / "staging"))
    assert table.count() == 9 and table.columns == staged.columns


def test_violation_report_lists_rows_of_duplicate_null_keys(spark, tmp_path):
    raw = edge_table(spark)
    doubled = raw.unionByName(raw.where("id IS NULL"))
    validated_build_job(doubled, str(tmp_path / "features"), str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report" / "staging_violations"))
    unique = report.where("check = 'unique_combination'")
    assert unique.where("incident_id IS NULL").count() == 2
    assert unique.where("incident_id = '5'").count() == 2


def test_quarantine_job_lets_the_rest_proceed(spark, sf_small, tmp_path):
    from casework.plans.layers import quarantine_bad_dates
    from casework.sources.tables import read_raw_reports
    out = str(tmp_path / "quarantine")
    bad = quarantine_bad_dates(spark, sf_small, out)
    staged = spark.read.parquet(out + "_staging")
    raw = read_raw_reports(spark, sf_small)
    assert bad.count() + staged.count() + raw.where("event_date IS NULL").count() == raw.count()


def test_a_fault_in_one_layer_fails_only_its_check(spark, sf_small):
    from pyspark.sql import functions as F

    from casework.plans.quality import build_layer_frames, not_null_violations_of
    from casework.sources.tables import read_raw_reports
    frames = build_layer_frames(read_raw_reports(spark, sf_small).where("id IS NOT NULL"))
    before = {(r.layer, r.check, r.column_name): r.failures for r in quality_suite_of(frames).collect()}
    frames["ml_features"] = frames["ml_features"].withColumn("incident_id", F.lit(None).cast("string"))
    after = {(r.layer, r.check, r.column_name): r.failures for r in quality_suite_of(frames).collect()}
    assert {k for k in after if after[k] != before[k]} == {("ml_features", "not_null", "incident_id")}
    assert {r.layer for r in not_null_violations_of(frames).where("column_name = 'incident_id'").collect()} == {"ml_features"}
