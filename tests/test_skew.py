"""A third of all rows under one key: key-based queries stay exact.

The hot key and its rows are made up for the test from the small tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from casework.sources.tables import read_raw_reports, read_report_updates


@pytest.fixture(scope="module")
def hot_dir(spark, sf_small, tmp_path_factory):
    out = tmp_path_factory.mktemp("hot")
    hot = (F.abs(F.xxhash64("upa", "employer", "final_narrative")) % 3) == 0
    raw = read_raw_reports(spark, sf_small)
    (raw.withColumn("id", F.when(hot, F.lit(42)).otherwise(F.col("id")))
     .withColumn("event_date", F.when(hot, F.lit("1/1/2020")).otherwise(F.col("event_date")))
     .withColumn("employer", F.when(hot, F.lit("HOT EMPLOYER")).otherwise(F.col("employer")))
     .repartition(4).write.parquet(str(out / "injury_reports.parquet")))
    updates = read_report_updates(spark, sf_small)
    (updates.withColumn("id", F.when(hot, F.lit(42)).otherwise(F.col("id")))
     .withColumn("event_date", F.when(hot, F.lit("1/1/2020")).otherwise(F.col("event_date")))
     .repartition(4).write.parquet(str(out / "report_updates.parquet")))
    return str(out)


def test_the_key_is_hot(spark, hot_dir):
    raw = read_raw_reports(spark, hot_dir)
    assert raw.where("id = 42").count() >= raw.count() / 4
