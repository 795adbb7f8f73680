"""Model jobs over a data folder: split sizes, preprocessing facts, training, scoring and evaluation."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.operators import deliveries, harmonize, intervals, layers, metrics, model
from casework.plans.layers import FEATURES_CTE_SQL, features_from_dir
from casework.schemas import CATEGORICAL_PREDICTORS, LABEL
from casework.session import join_path, new_run_folder, output_root
from casework.sources.reports import file_listing, path_exists, read_report_csv, write_rows_csv
from casework.sources.tables import read_raw_reports, read_report_updates, table_path, write_table

TEMPORAL_SPLIT_SIZES_SQL = f"""
WITH {FEATURES_CTE_SQL},
s AS (SELECT CASE WHEN event_year <= 2022 THEN 'train' WHEN event_year = 2023 THEN 'validation'
                  WHEN event_year >= 2024 THEN 'test' END AS split FROM features),
n AS (SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) t(split, o))
SELECT n.split, count(s.split) AS rows FROM n LEFT JOIN s USING (split) GROUP BY n.split, n.o ORDER BY n.o
"""

TRAINING_MEDIANS_SQL = f"""
WITH {FEATURES_CTE_SQL},
t AS (SELECT * FROM features WHERE event_year <= 2022)
SELECT 'event_month' AS column_name, median(CAST(event_month AS DOUBLE)) AS median FROM t
UNION ALL SELECT 'event_day_of_week', median(CAST(event_day_of_week AS DOUBLE)) FROM t
"""

_TRAIN_TEXT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'Unknown') AS category FROM t" for c in CATEGORICAL_PREDICTORS)

CATEGORY_VOCABULARY_SQL = f"""
WITH {FEATURES_CTE_SQL},
t AS (SELECT * FROM features WHERE event_year <= 2022),
v AS (SELECT DISTINCT * FROM ({_TRAIN_TEXT}))
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position
FROM v
"""

MAJORITY_BASELINE_SQL = f"""
WITH {FEATURES_CTE_SQL},
t AS (SELECT * FROM features WHERE event_year <= 2022),
c AS (SELECT high_severity_outcome AS predicted_label, count(*) AS label_rows FROM t
      WHERE high_severity_outcome IS NOT NULL GROUP BY 1)
SELECT CAST(predicted_label AS INTEGER) AS predicted_label, (SELECT count(*) FROM t) AS train_rows, label_rows
FROM c ORDER BY label_rows DESC, predicted_label LIMIT 1
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {FEATURES_CTE_SQL},
t AS (SELECT * FROM features WHERE event_year <= 2022 AND high_severity_outcome IS NOT NULL),
c AS (SELECT high_severity_outcome, count(*) AS rows FROM t GROUP BY 1)
SELECT high_severity_outcome, rows, (SELECT count(*) FROM t) / (2.0 * rows) AS weight FROM c ORDER BY 1
"""

_EVAL_TEXT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, split, coalesce({c}, 'Unknown') AS category FROM e" for c in CATEGORICAL_PREDICTORS)

UNSEEN_CATEGORY_RATES_SQL = f"""
WITH {FEATURES_CTE_SQL},
t AS (SELECT * FROM features WHERE event_year <= 2022),
v AS (SELECT DISTINCT * FROM ({_TRAIN_TEXT})),
e AS (SELECT *, CASE WHEN event_year = 2023 THEN 'validation' ELSE 'test' END AS split FROM features
      WHERE event_year >= 2023),
x AS ({_EVAL_TEXT}),
g AS (SELECT c.column_name, s.split FROM (SELECT DISTINCT column_name FROM v) c,
             (VALUES ('validation'), ('test')) s(split)),
k AS (SELECT x.column_name, x.split, count(*) AS rows,
             count(*) FILTER (WHERE v.category IS NULL) AS unseen_rows
      FROM x LEFT JOIN v ON x.column_name = v.column_name AND x.category = v.category GROUP BY 1, 2)
SELECT g.column_name, g.split, coalesce(k.rows, 0) AS rows, coalesce(k.unseen_rows, 0) AS unseen_rows,
       CAST(k.unseen_rows AS DOUBLE) / nullif(k.rows, 0) AS unseen_share
FROM g LEFT JOIN k USING (column_name, split)
"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_rows(features_from_dir(spark, data_dir))


def temporal_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the train, validation and test years."""
    return model.split_sizes(features_from_dir(spark, data_dir))


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of month and weekday."""
    return model.training_medians(_train(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The majority-class baseline of the training years."""
    return model.majority_baseline(_train(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training years."""
    return model.balanced_class_weights(_train(spark, data_dir))


def _stacked_text(features: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., column_name, category) with one row per row and categorical predictor, NULL as Unknown."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(model.UNKNOWN)).alias("category"))
        for c in CATEGORICAL_PREDICTORS]))
    return features.select(*keep, pairs.alias("p")).select(*keep, "p.column_name", "p.category")


def vocabulary_of(train: DataFrame) -> DataFrame:
    """Distinct training text per categorical predictor with its 0-based sorted position.

    The ranking window runs per column over distinct categories only.
    """
    distinct = _stacked_text(train, []).distinct()
    w = Window.partitionBy("column_name").orderBy("category")
    return distinct.select("column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("position"))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical predictor, the sorted training categories."""
    return vocabulary_of(_train(spark, data_dir))


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictor and evaluation split: rows whose category was never seen in training."""
    features = features_from_dir(spark, data_dir)
    vocab = vocabulary_of(model.training_rows(features)).select("column_name", "category",
                                                                F.lit(True).alias("seen"))
    evals = features.where(F.col("event_year") >= model.VALIDATION_YEAR).withColumn("split", model.split_of())
    # Counted per category before the join, so a frequent category costs one row per split.
    texts = _stacked_text(evals, ["split"]).groupBy("column_name", "split", "category").agg(F.count("*").alias("n"))
    counted = (texts.join(vocab, ["column_name", "category"], "left")
               .groupBy("column_name", "split")
               .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen_rows")))
    grid = spark.createDataFrame([(c, s) for c in CATEGORICAL_PREDICTORS for s in ("validation", "test")],
                                 "column_name string, split string")
    return (grid.join(counted, ["column_name", "split"], "left")
            .select("column_name", "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("unseen_rows", F.lit(0)).cast("long").alias("unseen_rows"),
                    F.try_divide(F.col("unseen_rows").cast("double"), F.col("rows")).alias("unseen_share")))


# Bump when the saved model layout or the fitting rule changes, so older saved models are not reused.
MODEL_FORMAT = "newton-penalised-intercept-1"


def model_path_for(spark: SparkSession, data_dir: str) -> str:
    """Where the severity model trained on ``data_dir`` is saved.

    The folder name is a digest of the model format and of the raw table's
    files (path, length, modification time), so a changed input or rule gets
    a new folder and an unchanged one finds its saved model.
    """
    listing = sorted(file_listing(spark, table_path(data_dir, "injury_reports")))
    digest = hashlib.sha256(repr((MODEL_FORMAT, data_dir, listing)).encode()).hexdigest()[:16]
    return join_path(output_root(spark), "models", f"severity-{digest}")


def fit_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> tuple[model.SeverityModel, str]:
    """Fit the severity model on the training years of ``data_dir`` and save it; returns it and its path."""
    path = model_path or model_path_for(spark, data_dir)
    fitted = model.fit_severity_model(_train(spark, data_dir))
    model.save_model(fitted, path)
    return fitted, path


def train_severity_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the class-weighted logistic model; return its coefficients."""
    fitted, _ = fit_and_save(spark, data_dir, model_path)
    return model.coefficient_frame(spark, fitted)


def _saved_model(spark: SparkSession, data_dir: str, model_path: str | None) -> model.SeverityModel:
    """The saved model for ``data_dir`` (trained and saved first if there is none yet)."""
    path = model_path or model_path_for(spark, data_dir)
    if not path_exists(spark, join_path(path, "coefficients", "_SUCCESS")):
        if model_path is not None:
            raise FileNotFoundError(f"no saved severity model at {model_path}")
        fit_and_save(spark, data_dir, path)
    return model.load_model(path)


def feature_vectors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Non-zero positions and values of the assembled model input of every row with a year.

    Medians and categories are those of the model saved at ``model_path``, or of
    the training years, for which no classifier is fitted.
    """
    fitted = _saved_model(spark, data_dir, model_path) if model_path else model.fit_inputs(_train(spark, data_dir))
    rows = features_from_dir(spark, data_dir).where(F.col("event_year").isNotNull())
    return model.feature_entries(fitted, rows, ["incident_id", "event_date"])


def score_new_reports(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Score every delivered line with the saved severity model and store the scored rows."""
    fitted = _saved_model(spark, data_dir, model_path)
    lines = deliveries.distinct_lines(read_report_updates(spark, data_dir))
    staged = layers.staging(lines, carry=["delivery_id", "line_number"])
    feats = layers.ml_features(layers.injury_cases(staged, carry=["delivery_id", "line_number"]),
                               carry=["delivery_id", "line_number"])
    scored = model.score(fitted, feats, keep=["delivery_id", "line_number", "incident_id"])
    path = out_path or join_path(new_run_folder(spark, "scored-reports"), "scored")
    write_table(scored, path)
    return spark.read.parquet(path)


MODEL_ROWS = ["dummy_most_frequent_validation", "dummy_most_frequent_test",
              "logistic_regression_balanced_validation", "logistic_regression_balanced_test"]


def evaluation_rows(features: DataFrame, fitted: model.SeverityModel) -> DataFrame:
    """Scored validation and test rows of both baselines: (model, label, score, prediction)."""
    evals = features.where(F.col("event_year") >= model.VALIDATION_YEAR).withColumn("split", model.split_of())
    majority = model.majority_baseline(model.training_rows(features)).first()
    if majority is None:
        raise ValueError("there are no training rows")
    label = int(majority["predicted_label"])
    dummy = evals.select(F.concat(F.lit("dummy_most_frequent_"), F.col("split")).alias("model"),
                         F.col(LABEL).alias("label"), F.lit(float(label)).alias("score"),
                         F.lit(label).alias("prediction"))
    logistic = (model.score(fitted, evals, keep=["split", LABEL])
                .select(F.concat(F.lit("logistic_regression_balanced_"), F.col("split")).alias("model"),
                        F.col(LABEL).alias("label"), "score", "prediction"))
    return dummy.unionByName(logistic)


def _small_result(scored: DataFrame, build) -> DataFrame:
    """Run ``build(scored)`` with ``scored`` cached, and return its (small) result materialised.

    The ranking metrics read the scored rows twice (score bucket boundaries,
    then the running sums); caching them for the duration avoids scoring
    twice, and the cache is released before returning.
    """
    scored = scored.persist()
    try:
        result = build(scored)
        rows, schema = result.collect(), result.schema
    finally:
        scored.unpersist()
    return scored.sparkSession.createDataFrame(rows, schema)


def _metric_rows(scored: DataFrame) -> DataFrame:
    """The four metric rows of :func:`evaluation_rows`, in a fixed order."""
    order = scored.sparkSession.createDataFrame([(m, i) for i, m in enumerate(MODEL_ROWS)], "model string, o int")
    return order.join(metrics.evaluation_table(scored, ["model"]), "model", "left").orderBy("o").drop("o")


def baseline_metrics_of(features: DataFrame, fitted: model.SeverityModel) -> DataFrame:
    """The four metric rows (two models on validation and test) in a fixed order."""
    return _small_result(evaluation_rows(features, fitted), _metric_rows)


def baseline_metrics_job(features: DataFrame, model_path: str, csv_path: str) -> DataFrame:
    """Fit and save the logistic model, evaluate both baselines and write the metrics CSV."""
    spark = features.sparkSession
    model.save_model(model.fit_severity_model(model.training_rows(features)), model_path)
    out = baseline_metrics_of(features, model.load_model(model_path))
    rows = out.collect()
    target = write_rows_csv(spark, rows, out.columns, csv_path)
    return read_report_csv(spark, target, out.schema)


def baseline_model_metrics(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           csv_path: str | None = None) -> DataFrame:
    """Both baselines evaluated on validation and test; the table is also written as one CSV file."""
    out = baseline_metrics_of(features_from_dir(spark, data_dir), _saved_model(spark, data_dir, model_path))
    rows = out.collect()
    write_rows_csv(spark, rows, out.columns,
                   csv_path or join_path(new_run_folder(spark, "model-metrics"), "baseline_model_metrics"))
    return spark.createDataFrame(rows, out.schema)


def logistic_metrics_by_year(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per event year: rows, positives, predicted positives and ROC AUC of the logistic model."""
    fitted = _saved_model(spark, data_dir, model_path)
    rows = features_from_dir(spark, data_dir).where(F.col("event_year").isNotNull())
    scored = model.score(fitted, rows, keep=["event_year", LABEL]).withColumnRenamed(LABEL, "label")

    def build(cached: DataFrame) -> DataFrame:
        counts = cached.groupBy("event_year").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).cast("long").alias("positives"),
            F.count_if(F.col("prediction") == 1).cast("long").alias("predicted_positives"))
        ranks = metrics.ranking_metrics(cached, ["event_year"]).select("event_year", "roc_auc")
        return counts.join(ranks, "event_year", "left").orderBy("event_year")

    return _small_result(scored, build)


def retraining_metrics(features: DataFrame) -> DataFrame:
    """Per event year: quality on it of a severity model trained on all earlier years.

    Years before which only one class occurs are left out. Feature rows are
    scored by their own year's model and ranked for all years in one pass.
    """
    dated = features.where(F.col("event_year").isNotNull())
    years = dated.groupBy("event_year").agg(
        F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives")).orderBy("event_year").collect()
    sizes, scored, before = [], [], (0, 0, 0)
    for year, *counts in years:
        if before[1] and before[2]:
            fitted = model.fit_severity_model(dated.where(F.col("event_year") < year))
            scored.append(model.score(fitted, dated.where(F.col("event_year") == year), keep=["event_year", LABEL])
                          .withColumnRenamed(LABEL, "label"))
            sizes.append((year, before[0], counts[0], counts[1]))
        before = tuple(map(sum, zip(before, counts)))
    table = features.sparkSession.createDataFrame(sizes, "event_year long, train_rows long, rows long, positives long")
    if not scored:
        return table.selectExpr("*", "0L AS predicted_positives", "0D AS roc_auc", "0D AS pr_auc")

    def build(cached: DataFrame) -> DataFrame:
        predicted = cached.groupBy("event_year").agg(F.count_if(F.col("prediction") == 1).alias("predicted_positives"))
        ranks = metrics.ranking_metrics(cached, ["event_year"]).withColumnRenamed("average_precision", "pr_auc")
        return table.join(predicted, "event_year").join(ranks, "event_year", "left").orderBy("event_year")

    return _small_result(reduce(DataFrame.unionAll, scored), build)


def yearly_retraining_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether yearly retraining withstands the 2024 title recoding: each year scored by a model of the years before."""
    return retraining_metrics(features_from_dir(spark, data_dir))


def harmonized_features_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with every title mapped to its code's canonical title first.

    The mapping is learned from classification codes and title texts only,
    never from labels, so using it for all years leaks nothing into training.
    """
    staged = layers.staging(read_raw_reports(spark, data_dir))
    mapping = harmonize.title_mapping(staged)
    return layers.ml_features(layers.injury_cases(harmonize.harmonize_titles(staged, mapping)))


def harmonized_baseline_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baselines trained and evaluated on harmonised titles, in the rows of the plain evaluation.

    Comparing with :func:`baseline_model_metrics` shows how much of the
    test-year loss of the logistic model comes from the 2024 title recoding.
    """
    features = harmonized_features_from_dir(spark, data_dir)
    fitted = model.fit_severity_model(model.training_rows(features))
    out = baseline_metrics_of(features, fitted)
    return spark.createDataFrame(out.collect(), out.schema)


#: Weights of the loss against the penalty that are tried.
STRENGTHS = [0.01, 0.1, 1.0, 10.0]


def candidate_scores(rows: DataFrame, candidates: dict[float, model.SeverityModel]) -> DataFrame:
    """Validation and test rows scored by every candidate: (c, split, label, score).

    The candidates share their preprocessing, so each row is prepared once.
    """
    first = next(iter(candidates.values()))
    scores = F.array(*[F.struct(F.lit(c).alias("c"), (1 / (1 + F.exp(-first.margin(fitted.coefficients)))).alias("score"))
                       for c, fitted in candidates.items()])
    evals = rows.where(F.col("event_year") >= model.VALIDATION_YEAR).withColumn("split", model.split_of())
    return first.entries(evals).select("split", F.col(LABEL).alias("label"), F.inline(scores))


def tuned_severity_model(features: DataFrame, path: str, strengths: list[float] | None = None) -> DataFrame:
    """Fit a severity model per strength, choose strength and threshold on the validation year, and save the choice.

    The test years are only measured. The chosen model is saved under ``path``
    with its preprocessing, and its threshold beside it.
    """
    strengths = strengths or STRENGTHS
    candidates = dict(zip(strengths, model.fit_severity_models(model.training_rows(features), strengths)))

    def build(scored: DataFrame) -> DataFrame:
        ranks = metrics.ranking_metrics(scored, ["c", "split"]).groupBy("c").agg(
            *(F.max(F.when(F.col("split") == s, F.col("average_precision"))).alias(f"{s}_pr_auc") for s in ("validation", "test")))
        best = metrics.best_thresholds(scored.where("split = 'validation'"), ["c"]).withColumnRenamed("f1", "validation_f1")
        ruled = scored.where("split = 'test'").join(F.broadcast(best), "c")  # one row per candidate
        cells = metrics.confusion_cells(ruled.withColumn("prediction", (F.col("score") >= F.col("threshold")).cast("int")), ["c"])
        test = metrics.ratio_metrics(cells).select("c", F.col("f1").alias("test_f1"))
        return ranks.join(best, "c").join(test, "c", "left").select(
            "c", "validation_pr_auc", "threshold", "validation_f1", "test_pr_auc", "test_f1")

    table = _small_result(candidate_scores(features, candidates), build)
    rows = sorted(table.collect())
    if not rows:
        raise ValueError("the validation year holds no high-severity case to choose by")
    chosen = max(rows, key=lambda r: r["validation_pr_auc"])
    model.save_model(candidates[chosen["c"]], path)
    spark = features.sparkSession
    write_table(spark.createDataFrame([(chosen["c"], chosen["threshold"])], "c double, threshold double"), join_path(path, "threshold"))
    return spark.createDataFrame([(*r, r["c"] == chosen["c"]) for r in rows], f"{table.schema.simpleString()[7:-1]}, chosen boolean")


def tune_severity_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each candidate strength with its threshold and quality on the validation and test years; the chosen one is saved."""
    return tuned_severity_model(features_from_dir(spark, data_dir), model_path or join_path(new_run_folder(spark, "tuned-severity"), "model"))


def model_metric_intervals(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A 95 % confidence interval for every metric of both baselines on the validation and test years."""
    features, fitted = features_from_dir(spark, data_dir), _saved_model(spark, data_dir, model_path)
    return _small_result(evaluation_rows(features, fitted), lambda scored: intervals.metric_intervals(scored, _metric_rows(scored)))
