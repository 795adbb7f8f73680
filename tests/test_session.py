"""Where jobs put their outputs, and temporary SQL settings."""

from __future__ import annotations

from casework.session import checkpoint_root, join_path, new_run_folder, output_root, session_conf


def test_output_root_follows_the_session(spark):
    configured = spark.conf.get("spark.casework.outputRoot")
    assert output_root(spark) == configured.rstrip("/")
    spark.conf.unset("spark.casework.outputRoot")
    try:
        assert output_root(spark) == join_path(checkpoint_root(spark), "casework")
    finally:
        spark.conf.set("spark.casework.outputRoot", configured)
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second and first.startswith(output_root(spark))


def test_session_conf_restores_previous_values(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "3"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
