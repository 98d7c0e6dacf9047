"""Occupancy model jobs: training set, split, fitting, evaluation and scoring.

The trained model is fitted once per session and data folder, saved with its
feature names under the run folder, and loaded once; every scoring job of the
same session reuses that loaded model.
"""

from __future__ import annotations

import os
import threading
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_stored_time
from wardwatch.functions.values import occupancy_label
from wardwatch.operators import recency
from wardwatch.operators.drift import feature_drift, value_counts
from wardwatch.operators.model import class_metrics, complete_rows, fit_forest, is_test_row, predict, predict_readings, with_split
from wardwatch.operators.outage import fit_outage_forest, hide_features, predict_partial
from wardwatch.operators.switching import switch_commands
from wardwatch.operators.wards import with_display_name
from wardwatch.schemas import FEATURES, LABEL, MEASURES, READING_COLUMNS
from wardwatch.session import run_dir
from wardwatch.sinks.tables import write_and_read, write_table
from wardwatch.sources.tables import read_table

TRAINING_COLUMNS = ("date",) + FEATURES + (LABEL,)
TRAINING_TYPES = {"date": "string", **{f: "double" for f in FEATURES}, LABEL: "int"}

# Forest settings that cross-validation compares, and how.
DEPTHS, BINS, FOLDS, PARALLEL_FITS = (10, 20), (32, 128), 3, 4

_models: dict[tuple[str, str], tuple[PipelineModel, PipelineModel, DataFrame]] = {}
_lock = threading.Lock()


def training_set(df: DataFrame) -> DataFrame:
    """Labelled readings with their declared types, columns bound by name."""
    return df.select(*[F.col(c).cast(TRAINING_TYPES[c]).alias(c) for c in TRAINING_COLUMNS])


def training_set_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training readings, every row, with declared types."""
    return training_set(read_table(spark, data_dir, "occupancy_samples"))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled rows as a feature array (training order) and a double label."""
    rows = complete_rows(training_set_scan(spark, data_dir))
    return rows.select("date", F.array(*[F.col(f) for f in FEATURES]).alias("features"), F.col(LABEL).cast("double").alias("label"))


def occupancy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row tagged 'test' (about 10%) or 'train' by a seeded hash of its date."""
    return with_split(training_set_scan(spark, data_dir))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = complete_rows(training_set_scan(spark, data_dir))
    test = is_test_row("date")
    return rows.where(~test), rows.where(test)


def train_occupancy_model(spark: SparkSession, data_dir: str, model_path: str | None = None, **params) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, evaluate on the held-out rows, optionally save.

    Returns the fitted model and a one-row frame of n_train, n_test and the
    class-1 F1, precision and recall.  There is no refit on all rows.
    """
    train, test = _train_test(spark, data_dir)
    model = fit_forest(train, **params)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = predict(model, test).select(F.col(LABEL).alias("label"), "prediction", F.lit(True).alias("held_out"))
    unscored = train.select(F.col(LABEL).alias("label"), F.lit(None).cast("int").alias("prediction"), F.lit(False).alias("held_out"))
    counts = [F.count_if(~F.col("held_out")).alias("n_train"), F.count_if(F.col("held_out")).alias("n_test")]
    metrics = class_metrics(scored.unionByName(unscored), extra=counts)
    return model, metrics.select("n_train", "n_test", "f1", "precision", "recall")


def _session_model(spark: SparkSession, data_dir: str, refit: bool = False) -> tuple[PipelineModel, PipelineModel, DataFrame]:
    # (fitted model, the same model loaded back from its saved folder, scores),
    # fitted once per session and data folder, or again with ``refit``.
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    with _lock:
        if refit or key not in _models:
            path = os.path.join(run_dir(spark, "occupancy_model"), "model")
            fitted, metrics = train_occupancy_model(spark, data_dir, path)
            # The scores are one row; keep them as a small local frame.
            metrics = spark.createDataFrame(metrics.collect(), metrics.schema)
            _models[key] = (fitted, PipelineModel.load(path), metrics)
        return _models[key]


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The session's occupancy model for ``data_dir``: fitted and saved once, loaded once."""
    return _session_model(spark, data_dir)[1]


def occupancy_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the occupancy forest on the 90% split and report held-out scores.

    The fitted model is saved with its feature names to the run folder and
    becomes the model that the session's scoring jobs use.
    """
    return _session_model(spark, data_dir, refit=True)[2]


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the forest fitted on the training rows for every held-out row.

    The forest is fitted anew from the current samples, and the session's
    scoring jobs use it from then on.
    """
    _, test = _train_test(spark, data_dir)
    return predict(_session_model(spark, data_dir, refit=True)[1], test).select(*TRAINING_COLUMNS, "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model over an existing directory, load it, and compare predictions.

    The fitted model is the session's forest as it came out of fitting (not
    the copy loaded from its first save).
    """
    _, test = _train_test(spark, data_dir)
    model = _session_model(spark, data_dir)[0]
    path = os.path.join(run_dir(spark, "model_roundtrip"), "model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = predict(model, test, out_col="prediction_before")
    both = predict(loaded, before, out_col="prediction_after")
    return both.select("date", LABEL, "prediction_before", "prediction_after")


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its predicted occupancy class (null if a feature is null)."""
    readings = read_table(spark, data_dir, "room_readings").select(*READING_COLUMNS)
    return predict_readings(trained_model(spark, data_dir), readings)


def occupancy_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's class turned into the status name shown to users."""
    df = read_table(spark, data_dir, "occupancy_samples")
    return df.select("date", LABEL, occupancy_label(LABEL).alias("status"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 precision, recall and F1 of a stand-in light-threshold predictor.

    The predictor (light of 300 lux or more means occupied) gives the metric
    something to score without a model; rows lacking the label or light are
    left out.
    """
    df = read_table(spark, data_dir, "occupancy_samples").where(F.col(LABEL).isNotNull() & F.col("light").isNotNull())
    scored = df.select(F.col(LABEL).alias("label"), F.when(F.col("light") >= 300, 1).otherwise(0).alias("prediction"))
    return class_metrics(scored)


def room_switching_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """On and off commands for each room's appliances, from its predicted occupancy.

    Of several readings of a room at one time, the one with the smallest
    measures counts.  Readings without a room, time or feature are left out.
    """
    usable = F.col("room_id").isNotNull() & parse_stored_time("timestamp").isNotNull()
    rows = complete_rows(read_table(spark, data_dir, "room_readings").where(usable), MEASURES, None)
    single = rows.groupBy("room_id", "timestamp").agg(F.min(F.struct(*MEASURES)).alias("r")).select("room_id", "timestamp", "r.*")
    scored = predict_readings(trained_model(spark, data_dir), single).select("room_id", "timestamp", "prediction")
    return switch_commands(write_and_read(scored, os.path.join(run_dir(spark, "room_switching_history"), "scored")))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings against the training samples, feature by feature.

    A growing distance shows that the occupancy model no longer fits its input.
    """
    counts = value_counts(read_table(spark, data_dir, "occupancy_samples"), read_table(spark, data_dir, "room_readings"))
    return feature_drift(counts, os.path.join(run_dir(spark, "feature_drift_report"), "counts"))


def forest_setting_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated scores of the forest's depth and bins; ``chosen`` marks the best.

    The training rows are dealt into folds by their date, so repeated rows
    stay together, and the held-out test rows are never read.  Each setting
    predicts every fold with a forest fitted on the others.
    """
    root = run_dir(spark, "forest_setting_selection")
    train, _ = _train_test(spark, data_dir)
    dealt = train.select(*FEATURES, LABEL, F.pmod(F.xxhash64("date"), F.lit(FOLDS)).alias("fold"))

    def predict_fold(case: tuple[int, int, int]) -> None:
        depth, bins, fold = case
        model = fit_forest(dealt.where(F.col("fold") != fold), maxDepth=depth, maxBins=bins)
        scored = predict(model, dealt.where(F.col("fold") == fold))
        rows = scored.select(F.lit(depth).alias("max_depth"), F.lit(bins).alias("max_bins"), F.col(LABEL).alias("label"), "prediction")
        write_table(rows, os.path.join(root, f"part={depth}-{bins}-{fold}"))

    with ThreadPool(PARALLEL_FITS) as pool:
        pool.map(inheritable_thread_target(spark)(predict_fold), list(product(DEPTHS, BINS, range(FOLDS))), chunksize=1)
    scored = spark.read.schema("max_depth int, max_bins int, label int, prediction int").parquet(root)
    scores = class_metrics(scored, extra=[F.count("*").alias("n_rows")], by=("max_depth", "max_bins"))
    best = Window.partitionBy(F.lit(1)).orderBy(F.desc("f1"), "max_depth", "max_bins")
    return scores.select("max_depth", "max_bins", "n_rows", "f1", "precision", "recall", (F.row_number().over(best) == 1).alias("chosen"))


def sensor_outage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted occupancy of stored readings that lack some sensor's measure.

    How well this works is written to ``scores`` under the run's folder: the
    held-out rows' metrics with each feature hidden.
    """
    train, test = _train_test(spark, data_dir)
    model = fit_outage_forest(train)
    hidden = test.select("*", F.posexplode(F.array(*map(F.lit, FEATURES))).alias("number", "hidden_feature"))
    scored = predict(model, hide_features(hidden, F.expr("shiftleft(1, number)")))
    metrics = class_metrics(scored.withColumnRenamed(LABEL, "label"), by=["hidden_feature"])
    write_table(metrics, os.path.join(run_dir(spark, "sensor_outage_predictions"), "scores"))
    return predict_partial(model, read_table(spark, data_dir, "room_readings").select(*READING_COLUMNS))


def ward_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each hour of the week every ward's rooms are occupied.

    A room counts once a minute, by its latest complete reading of that
    minute, so replayed readings change nothing.
    """
    timed = recency.with_reading_time(read_table(spark, data_dir, "room_readings").select(*READING_COLUMNS))
    usable = complete_rows(timed.where(F.col("room_id").isNotNull() & F.col(recency.TIME).isNotNull()), MEASURES, None)
    latest = recency.latest_per_key(usable.withColumn("minute", F.substring("timestamp", 1, 16)), ["room_id", "minute"], READING_COLUMNS)
    scored = with_display_name(predict_readings(trained_model(spark, data_dir), latest), read_table(spark, data_dir, "wards"), out_col="ward")
    time = parse_stored_time("timestamp")
    hours = scored.groupBy("ward", (F.weekday(time) + 1).alias("weekday"), F.hour(time).alias("hour"))
    counted = hours.agg(F.count("*").alias("room_minutes"), F.count_if(F.col("prediction") == 1).alias("occupied_minutes"))
    return counted.withColumn("occupied_share", F.col("occupied_minutes") / F.col("room_minutes"))
