"""Jobs that store tables: strict build, report files, full refresh, incremental refresh, stream restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casework.operators import layers
from casework.plans import jobs
from casework.plans.layers import cases_from_dir
from casework.sources.reports import read_report_csv
from casework.sources.tables import read_raw_reports, read_report_updates


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_build_layers_aborts_before_writing_and_is_idempotent(spark, sf_small, tmp_path):
    raw = read_raw_reports(spark, sf_small)
    clean = layers.without_bad_dates(raw)
    out = str(tmp_path / "layers")
    first = {r.layer: r.rows for r in jobs.build_layers_job(clean, out).collect()}
    assert first == {"staging_strict": layers.staging_strict(clean).count(),
                     "injury_cases": layers.staging_strict(clean).count(),
                     "ml_features_filled": layers.ml_features_filled(
                         layers.injury_cases(layers.staging_strict(clean))).count()}
    stored = rows_of(spark.read.parquet(out + "/injury_cases"))
    jobs.build_layers_job(clean, out)
    assert rows_of(spark.read.parquet(out + "/injury_cases")) == stored
    with pytest.raises(Exception):
        jobs.build_layers_job(raw, out)
    assert rows_of(spark.read.parquet(out + "/injury_cases")) == stored


def test_eda_reports_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path / "eda")
    summary = {r.report: r.rows for r in jobs.eda_reports(spark, sf_small, out).collect()}
    assert len(summary) == 10
    frames = jobs.eda_report_frames(cases_from_dir(spark, sf_small))
    for name, frame in frames.items():
        back = read_report_csv(spark, f"{out}/reports/{name}.csv", frame.schema)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in frame.collect()], name
        assert summary[name] == frame.count()
    titles = [r.event_title for r in frames["top_event_types"].collect()]
    assert titles == [r.event_title for r in read_report_csv(
        spark, f"{out}/reports/top_event_types.csv", frames["top_event_types"].schema).collect()]


def test_eda_reports_need_the_case_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.eda_reports_job(spark, str(tmp_path / "missing"), str(tmp_path / "reports"))


def test_incremental_refresh_takes_late_lines_of_a_known_delivery(spark, sf_small, tmp_path):
    raw, updates = read_raw_reports(spark, sf_small), read_report_updates(spark, sf_small)
    early = updates.where(F.col("line_number") % 2 == 0)
    assert early.select("delivery_id").intersect(updates.subtract(early).select("delivery_id")).count() > 0
    jobs.incremental_case_refresh_job(raw, early, str(tmp_path / "late"))
    late = jobs.incremental_case_refresh_job(raw, updates, str(tmp_path / "late"))
    assert rows_of(late) == rows_of(jobs.incremental_case_refresh_job(raw, updates, str(tmp_path / "once")))
