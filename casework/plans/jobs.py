"""Multi-step jobs that store tables: ingest, layer builds, report files and the full refresh.

Every job writes complete tables with overwrite semantics, so rerunning a
job on unchanged input leaves identical tables. Where a write depends on a
result that might fail (a strict date parse, a data check), that result is
established first by a cheap pruned scan, so the failure surfaces before
anything is replaced. Long chains are cut by reading back written tables, or
by ``DataFrame.checkpoint()`` in the shared checkpoint folder, so a lost
executor does not force recomputing them.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.columns import parse_date_lenient
from casework.operators import deliveries, layers, quality, reports
from casework.operators import profile as profiles
from casework.plans import model as model_plans
from casework.plans.layers import CASES_CTE_SQL
from casework.plans.quality import quality_suite_of
from casework.schemas import CASE_COLUMNS, FEATURE_COLUMNS, RAW_NAMES
from casework.session import ensure_checkpoint_dir, join_path, new_run_folder, output_root, session_conf
from casework.sources.landed import files_without_rows, infer_columns, landed_report_rows, landed_text_rows, typed_table
from casework.sources.reports import path_exists, write_rows_csv
from casework.sources.tables import (read_landed_files, read_raw_reports, read_report_updates,
                                     write_table)

# --------------------------------------------------------------------------- reference SQL

# Layer statuses of the validated build: staging fails on NULL keys or repeated key pairs; cases and
# features (the same rows and values) fail on NULL keys or labels, or labels outside 0 and 1.
VALIDATED_BUILD_SQL = f"""
WITH {CASES_CTE_SQL},
st AS (SELECT count(*) AS n, count(*) FILTER (WHERE incident_id IS NULL OR event_date IS NULL) AS bad FROM staged),
dup AS (SELECT count(*) AS d FROM (SELECT 1 FROM staged GROUP BY incident_id, event_date HAVING count(*) > 1)),
ca AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE incident_id IS NULL OR event_date IS NULL OR high_severity_outcome IS NULL
                               OR high_severity_outcome NOT IN (0, 1)) AS bad FROM cases),
s AS (SELECT (SELECT bad FROM st) + (SELECT d FROM dup) = 0 AS ok_staging, (SELECT bad FROM ca) = 0 AS ok_cases)
SELECT 'staging' AS layer, CASE WHEN ok_staging THEN 'pass' ELSE 'fail' END AS status,
       (SELECT n FROM st) AS rows FROM s
UNION ALL SELECT 'injury_cases', CASE WHEN NOT ok_staging THEN 'skipped' WHEN ok_cases THEN 'pass' ELSE 'fail' END,
       CASE WHEN ok_staging THEN (SELECT n FROM ca) END FROM s
UNION ALL SELECT 'ml_features', CASE WHEN NOT (ok_staging AND ok_cases) THEN 'skipped' ELSE 'pass' END,
       CASE WHEN ok_staging AND ok_cases THEN (SELECT n FROM ca) END FROM s
"""


def _top_rows(column: str, k: int) -> str:
    return f"(SELECT least({k}, count(DISTINCT {column})) FROM cases)"


def _rate_rows(column: str, min_cases: int, k: int) -> str:
    return (f"(SELECT least({k}, count(*)) FROM (SELECT {column} FROM cases WHERE {column} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) >= {min_cases}))")


# Row count of each of the ten exploratory reports.
EDA_REPORTS_SQL = f"""
WITH {CASES_CTE_SQL}
SELECT 'target_distribution' AS report,
       CAST((SELECT count(*) FROM (SELECT DISTINCT high_severity_outcome FROM cases)) AS BIGINT) AS rows
UNION ALL SELECT 'cases_by_year', (SELECT count(*) FROM (SELECT DISTINCT event_year FROM cases))
UNION ALL SELECT 'date_range', 1
UNION ALL SELECT 'missing_values', {len(CASE_COLUMNS)}
UNION ALL SELECT 'top_states', {_top_rows('state', 15)}
UNION ALL SELECT 'top_event_types', {_top_rows('event_title', 15)}
UNION ALL SELECT 'top_body_parts', {_top_rows('body_part_title', 15)}
UNION ALL SELECT 'top_sources', {_top_rows('source_title', 15)}
UNION ALL SELECT 'high_severity_by_event_type', {_rate_rows('event_title', 100, 15)}
UNION ALL SELECT 'high_severity_by_body_part', {_rate_rows('body_part_title', 100, 15)}
"""

# --------------------------------------------------------------------------- ingest


# Each input row of the file decoder holds a whole file, so batches stay a few files small and
# binary values may exceed 2 GiB.
LANDED_DECODE_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    "spark.sql.execution.arrow.useLargeVarTypes": "true",
}


def ingest_landed(landed: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed files into the raw table at ``table_path`` (replaced); return it and the empty files."""
    spark = landed.sparkSession
    rows = landed_report_rows(landed)
    with session_conf(spark, LANDED_DECODE_SETTINGS):
        write_table(rows, table_path)
    stored = spark.read.parquet(table_path)
    empty = files_without_rows(landed, stored)
    write_table(empty, table_path + "_empty_files")
    return stored, spark.read.parquet(table_path + "_empty_files")


def load_raw_reports(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Ingest every landed file of ``data_dir`` into one typed raw report table and return it."""
    path = table_path or join_path(output_root(spark), "landed_reports")
    stored, _ = ingest_landed(read_landed_files(spark, data_dir), path)
    return stored.select(*RAW_NAMES, "source_path")


def load_any_csv_job(landed: DataFrame, table_path: str) -> DataFrame:
    """Combine landed CSV files of any columns into one typed table at ``table_path`` and list its columns.

    Lines are decoded once, as text, and kept in the checkpoint folder while the
    types are inferred from all of them. Header texts that differ only in case
    are separate columns, so read the table with ``spark.sql.caseSensitive``.
    """
    spark = landed.sparkSession
    ensure_checkpoint_dir(spark)
    with session_conf(spark, LANDED_DECODE_SETTINGS):
        text = landed_text_rows(landed).checkpoint()
    found = sorted(infer_columns(text).collect())  # one row per column
    if found:
        with session_conf(spark, {"spark.sql.caseSensitive": "true"}):
            write_table(typed_table(text, {r["column_name"]: r["data_type"] for r in found}), table_path)
    total = text.where("is_line").count()
    return spark.createDataFrame([(*r, total) for r in found],
                                 "column_name string, data_type string, non_null_count bigint, total_rows bigint")


def load_any_csv(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every landed CSV file of ``data_dir``, whatever its columns, into one table; gives the columns found."""
    return load_any_csv_job(read_landed_files(spark, data_dir), table_path or join_path(output_root(spark), "landed_any_csv"))


# --------------------------------------------------------------------------- script-path build

BUILD_LAYERS = ["staging_strict", "injury_cases", "ml_features_filled"]


def build_layers_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Strict staging, cases and filled features, replaced together; no checks.

    A one-column scan looks for unreadable date text first, so a bad date
    aborts the job before any stored layer changes. Each layer is then built
    from the layer written before it, which cuts the lineage and lets each
    read take only the columns it needs.
    """
    spark = raw.sparkSession
    bad = layers.quarantine_bad_dates(raw.select("event_date")).limit(1).collect()
    if bad:
        raise ValueError(f"unreadable event date: {bad[0]['event_date']!r}; no layer was replaced")
    build = {
        "staging_strict": lambda: layers.staging_strict(raw),
        "injury_cases": lambda: layers.injury_cases(spark.read.parquet(join_path(out_dir, "staging_strict"))),
        "ml_features_filled": lambda: layers.ml_features_filled(
            spark.read.parquet(join_path(out_dir, "injury_cases"))),
    }
    counts = []
    for name in BUILD_LAYERS:
        path = join_path(out_dir, name)
        write_table(build[name](), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "layer string, rows bigint")


def build_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Script-path full refresh of the three layers from the raw reports of ``data_dir``."""
    return build_layers_job(read_raw_reports(spark, data_dir), out_dir or join_path(output_root(spark), "script"))


# --------------------------------------------------------------------------- validated build

VALIDATED_LAYERS = ["staging", "injury_cases", "ml_features"]


def _violations(frame: DataFrame, layer: str) -> DataFrame:
    checks = quality.LAYER_CHECKS[layer]
    parts = [quality.not_null_violations(frame, layer, checks["not_null"])
             .select("layer", F.lit("not_null").alias("check"), "column_name", "incident_id", "event_date")]
    for keys in checks["unique"]:
        dups = quality.duplicate_key_violations(frame, keys).select(*[F.col(k).alias(f"_dup_{k}") for k in keys])
        same_key = reduce(lambda a, b: a & b, [frame[k].eqNullSafe(dups[f"_dup_{k}"]) for k in keys])
        parts.append(frame.join(dups, same_key, "left_semi")
                     .select(F.lit(layer).alias("layer"), F.lit("unique_combination").alias("check"),
                             F.lit(", ".join(keys)).alias("column_name"), "incident_id", "event_date"))
    for col, values in checks["accepted_values"].items():
        parts.append(frame.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
                     .select(F.lit(layer).alias("layer"), F.lit("accepted_values").alias("check"),
                             F.lit(col).alias("column_name"), "incident_id", "event_date"))
    return reduce(DataFrame.unionByName, parts)


def validated_build_job(raw: DataFrame, features_path: str, report_dir: str) -> DataFrame:
    """Build staging, cases and features in order, checking each; stop at the first failing layer.

    Layers are narrow projections of the raw table, so a layer's checks and
    its row count read only the columns they need from the raw scan instead
    of materialising the layer. Violating rows of a failed layer are written
    to ``report_dir``. The stored feature table is replaced only when every
    layer passes.
    """
    spark = raw.sparkSession
    build = {
        "staging": lambda prev: layers.staging(raw),
        "injury_cases": lambda prev: layers.injury_cases(prev),
        "ml_features": lambda prev: layers.ml_features(prev),
    }
    results, prev, failed = [], None, False
    for layer in VALIDATED_LAYERS:
        if failed:
            results.append((layer, "skipped", None))
            continue
        frame = build[layer](prev)
        summary = quality_suite_of({layer: frame}).collect()
        rows = frame.count()
        passed = all(r["passed"] for r in summary)
        results.append((layer, "pass" if passed else "fail", rows))
        if not passed:
            failed = True
            write_table(_violations(frame, layer), join_path(report_dir, f"{layer}_violations"))
        prev = frame
    if not failed:
        write_table(prev, features_path, partition_by=["event_year"])
    return spark.createDataFrame(results, "layer string, status string, rows bigint")


def validated_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated build of the raw reports of ``data_dir``; the feature table changes only if all pass."""
    root = out_dir or join_path(output_root(spark), "validated")
    return validated_build_job(read_raw_reports(spark, data_dir), join_path(root, "ml_features"),
                               new_run_folder(spark, "validation-report"))


# --------------------------------------------------------------------------- exploratory reports

def eda_report_frames(cases: DataFrame) -> dict[str, DataFrame]:
    """The ten exploratory reports of a case table, by report name."""
    return {
        "target_distribution": reports.target_distribution(cases),
        "cases_by_year": reports.cases_by_year(cases),
        "date_range": reports.date_range(cases),
        "missing_values": profiles.missing_values(cases),
        "top_states": reports.top_k(cases, "state", 15),
        "top_event_types": reports.top_k(cases, "event_title", 15),
        "top_body_parts": reports.top_k(cases, "body_part_title", 15),
        "top_sources": reports.top_k(cases, "source_title", 15),
        "high_severity_by_event_type": reports.severity_rate(cases, "event_title", 100, 15),
        "high_severity_by_body_part": reports.severity_rate(cases, "body_part_title", 100, 15),
    }


# The reports are independent small jobs; this many are submitted to Spark at once.
REPORT_CONCURRENCY = 4


def eda_reports_job(spark: SparkSession, cases_path: str, report_dir: str) -> DataFrame:
    """Write the ten reports of the stored case table as CSV files; fail early if the table is missing.

    The reports are computed as concurrent Spark jobs (each is a small
    aggregation over a few pruned columns), then each bounded result is
    written to its own file in report order.
    """
    if not path_exists(spark, cases_path):
        raise FileNotFoundError(f"the case table {cases_path} does not exist; build it first")
    cases = spark.read.parquet(cases_path).select(*CASE_COLUMNS)
    frames = eda_report_frames(cases)
    with ThreadPoolExecutor(max_workers=REPORT_CONCURRENCY) as pool:
        results = dict(zip(frames, pool.map(lambda frame: frame.collect(), frames.values())))
    counts = []
    for name, frame in frames.items():
        write_rows_csv(spark, results[name], frame.columns, join_path(report_dir, name))
        counts.append((name, len(results[name])))
    return spark.createDataFrame(counts, "report string, rows bigint")


def eda_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the case table of ``data_dir``, then write its ten exploratory reports as CSV files."""
    root = out_dir or join_path(output_root(spark), "eda")
    cases_path = join_path(root, "injury_cases")
    write_table(layers.injury_cases(layers.staging(read_raw_reports(spark, data_dir))), cases_path)
    return eda_reports_job(spark, cases_path, join_path(root, "reports"))


# --------------------------------------------------------------------------- full refresh

REFRESH_STEPS = ["load_raw_reports", "merge_report_updates", "validated_build", "eda_reports",
                 "baseline_model_metrics"]


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, merge, validated build, reports and model metrics in order; stop at the first failure.

    A step fails if it raises or, for the validated build, if any layer does
    not pass; every later step is skipped and its stored tables stay as they
    were.
    """
    root = out_dir or join_path(output_root(spark), "refresh")
    state: dict[str, object] = {}

    def ingest() -> int:
        landed, _ = ingest_landed(read_landed_files(spark, data_dir), join_path(root, "landed_reports"))
        raw = read_raw_reports(spark, data_dir).unionByName(landed.select(*RAW_NAMES))
        write_table(raw, join_path(root, "raw_reports"))
        state["raw"] = spark.read.parquet(join_path(root, "raw_reports"))
        return state["raw"].count()

    def merge() -> int:
        write_table(deliveries.merge_updates(state["raw"], read_report_updates(spark, data_dir)),
                    join_path(root, "current_reports"))
        state["merged"] = spark.read.parquet(join_path(root, "current_reports"))
        return state["merged"].count()

    def validate() -> int | None:
        merged = state["merged"].select(*RAW_NAMES)
        status = validated_build_job(merged, join_path(root, "ml_features"),
                                     join_path(root, "validation_report")).collect()
        if any(r["status"] != "pass" for r in status):
            raise RuntimeError("validated build failed: " + ", ".join(f"{r['layer']}={r['status']}" for r in status))
        return int(status[-1]["rows"])

    def eda() -> int:
        cases = layers.injury_cases(layers.staging(state["merged"].select(*RAW_NAMES)))
        write_table(cases, join_path(root, "injury_cases"))
        return eda_reports_job(spark, join_path(root, "injury_cases"), join_path(root, "reports")).count()

    def evaluate() -> int:
        features = spark.read.parquet(join_path(root, "ml_features")).select(*FEATURE_COLUMNS)
        return model_plans.baseline_metrics_job(features, join_path(root, "model"),
                                                join_path(root, "reports", "baseline_model_metrics")).count()

    steps = dict(zip(REFRESH_STEPS, [ingest, merge, validate, eda, evaluate]))
    results, failed = [], False
    for name, step in steps.items():
        if failed:
            results.append((name, "skipped", None))
            continue
        try:
            results.append((name, "pass", int(step())))
        except Exception:
            logging.getLogger(__name__).exception("refresh step %s failed", name)
            failed = True
            results.append((name, "fail", None))
    return spark.createDataFrame(results, "step string, status string, rows bigint")


# --------------------------------------------------------------------------- incremental case refresh

def _year_of_text(col: str = "event_date"):
    return F.year(parse_date_lenient(col)).cast("long")


def incremental_case_refresh_job(raw: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Bring the stored case table up to date with deliveries not applied yet.

    State lives in ``state_dir``: the merged report file and the case table,
    both partitioned by event year, and the keys of the applied lines (written
    last, so an interrupted first build is simply redone). The first run
    merges every available delivery into the raw file in one pass. Later runs
    recompute only the year partitions touched by new lines (a report's key
    fixes its event date and so its partition) and replace just those with
    dynamic partition overwrite. Lines that arrive later for a delivery already
    seen count as new ones. A run without new lines changes nothing.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    merged_path, cases_path = join_path(state_dir, "merged"), join_path(state_dir, "cases")
    applied_path = join_path(state_dir, "applied_lines")
    book = ["last_delivery_id", "last_delivered_at", "last_line_number"]

    def cases_of(merged: DataFrame) -> DataFrame:
        return layers.injury_cases(layers.staging(merged, carry=["last_delivery_id"]), carry=["last_delivery_id"])

    if not path_exists(spark, join_path(applied_path, "_SUCCESS")):
        write_table(deliveries.merge_updates(raw, updates).withColumn("_year", _year_of_text()), merged_path,
                    partition_by=["_year"])
        write_table(cases_of(spark.read.parquet(merged_path).drop("_year")), cases_path, partition_by=["event_year"])
        write_table(updates.select(*deliveries.LINE_KEY).distinct(), applied_path)
    else:
        applied = spark.read.parquet(applied_path)
        new_lines = (deliveries.distinct_lines(updates)
                     .join(applied, deliveries.LINE_KEY, "left_anti")
                     .checkpoint(eager=True))
        if not new_lines.isEmpty():
            current = spark.read.parquet(merged_path)
            touched = new_lines.select(_year_of_text().alias("_year")).distinct()
            in_touched = current.join(F.broadcast(touched), current["_year"].eqNullSafe(touched["_year"]),
                                      "left_semi")
            merged = (deliveries.apply_deliveries(in_touched.drop("_year"), new_lines)
                      .withColumn("_year", _year_of_text())
                      .checkpoint(eager=True))
            with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
                write_table(merged, merged_path, partition_by=["_year"])
                write_table(cases_of(merged), cases_path, partition_by=["event_year"])
            new_lines.select(*deliveries.LINE_KEY).write.mode("append").parquet(applied_path)
    stored = spark.read.parquet(cases_path)
    return stored.withColumn("event_year", F.col("event_year").cast("long")).select(*CASE_COLUMNS, *book[:1])


def incremental_case_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep a stored case table current with the deliveries of ``data_dir`` and return it."""
    return incremental_case_refresh_job(read_raw_reports(spark, data_dir), read_report_updates(spark, data_dir),
                                        state_dir or new_run_folder(spark, "incremental-cases"))
