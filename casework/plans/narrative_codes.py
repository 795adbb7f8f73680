"""Code suggestions for delivered reports, learned from past narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import deliveries, layers, model, narrative_codes
from casework.session import join_path, new_run_folder
from casework.sources.tables import read_raw_reports, read_report_updates


def suggest_codes_from_narrative(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Suggest the four classification codes of every delivered line from its narrative.

    Learns from reports of the training years and saves the counts; a
    ``model_path`` that holds saved counts is used as it is.
    """
    if model_path is None:
        past = layers.staging(read_raw_reports(spark, data_dir)).where(F.year("event_date") <= model.TRAIN_LAST_YEAR)
        model_path = join_path(new_run_folder(spark, "narrative-codes"), "model")
        narrative_codes.save(narrative_codes.learn(past), model_path)
    lines = layers.staging(deliveries.distinct_lines(read_report_updates(spark, data_dir)), carry=["delivery_id", "line_number"])
    return narrative_codes.suggest(lines, narrative_codes.load(spark, model_path))
