"""Jobs that run again: over further deliveries, over folders of part files, and after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casework.plans import layers
from casework.sources.landed import parse_csv
from casework.sources.tables import scan_table, write_table


@pytest.fixture
def halves(spark, sf_small):
    """The delivered lines cut in time, newer ones apart from older ones."""
    lines = scan_table(spark, sf_small, "report_updates")
    middle = lines.select(F.median(F.unix_timestamp("delivered_at"))).first()[0]
    newer = F.unix_timestamp("delivered_at") > middle
    return lines.where(newer), lines.where(~newer)


def test_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        write_table(spark.range(5).where(F.raise_error(F.lit("broken")).isNull()), path)
    assert spark.read.parquet(path).count() == 3
    write_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2


def test_event_year_keeps_its_type(spark, sf_small, tmp_path):
    assert dict(layers.ml_features(spark, sf_small, str(tmp_path / "f")).dtypes)["event_year"] == "bigint"


def test_very_long_field_is_read():
    narrative = "word " * 40_000
    rows = next(parse_csv("a.csv", f'ID,Final Narrative\n1,"{narrative}"\n'.encode()))
    assert rows["final_narrative"][0] == narrative
