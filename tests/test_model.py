"""Occupancy model: split, metrics, scoring and persistence."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardwatch.functions.values import fahrenheit_to_celsius, occupancy_label
from wardwatch.operators import model as model_operators
from wardwatch.operators.model import class_metrics, fit_forest, predict, predict_readings, with_split
from wardwatch.plans import occupancy


def test_metrics_of_a_known_confusion(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    m = class_metrics(spark.createDataFrame(rows, "label int, prediction int")).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 1, 2, 4)
    assert m.precision == pytest.approx(0.75) and m.recall == pytest.approx(0.6) and m.f1 == pytest.approx(2 / 3)


def test_metrics_without_positive_predictions_are_zero(spark):
    m = class_metrics(spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_split_is_disjoint_complete_and_partition_free(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    a = occupancy.occupancy_split(spark, data)
    b = with_split(occupancy.training_set_scan(spark, data).repartition(13))
    assert a.count() == occupancy.training_set_scan(spark, data).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    test_share = a.where("split = 'test'").count() / a.count()
    assert 0.07 < test_share < 0.13
    same_date = a.groupBy("date").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert same_date.count() == 0


def test_labels_and_conversion(spark):
    df = spark.createDataFrame([(0, 32.0), (1, 212.0), (2, -40.0), (None, None)], "c int, t double")
    got = [(r.s, r.c) for r in df.select(occupancy_label("c").alias("s"), fahrenheit_to_celsius("t").alias("c")).collect()]
    assert got == [("Not Occupied", 0.0), ("Occupied", 100.0), ("2", -40.0), (None, None)]


def test_forest_quality_save_load_and_null_features(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.01")
    model, scores = occupancy.train_occupancy_model(spark, data, os.path.join(scratch, "model"))
    s = scores.first()
    assert s.f1 >= 0.9 and s.n_test > 0 and s.n_train > 8 * s.n_test
    loaded = PipelineModel.load(os.path.join(scratch, "model"))
    assert loaded.stages[0].getInputCols() == ["temperature", "humidity", "light", "co2", "humidity_ratio"]
    readings = spark.read.parquet(os.path.join(data, "room_readings.parquet"))
    a = predict_readings(model, readings)
    b = predict_readings(loaded, readings)
    assert a.exceptAll(b).count() == 0
    nulls = a.where("temperature IS NULL OR humidity IS NULL OR light_level IS NULL OR co2 IS NULL OR humidity_ratio IS NULL")
    assert nulls.count() > 0 and nulls.where("prediction IS NOT NULL").count() == 0
    assert a.where("prediction IS NULL").count() == nulls.count()


def test_equal_features_get_equal_predictions(spark):
    train = spark.createDataFrame([(20.0 + i % 3, 30.0, 500.0 * (i % 2), 400.0 + 300 * (i % 2), 0.004, i % 2) for i in range(60)],
                                  "temperature double, humidity double, light double, co2 double, humidity_ratio double, occupancy int")
    model = fit_forest(train, numTrees=5, maxDepth=3)
    out = predict(model, train).groupBy("temperature", "light").agg(F.countDistinct("prediction").alias("n"))
    assert out.where("n > 1").count() == 0


def test_report_can_score_celsius(spark):
    from wardwatch.plans.report import report_rows

    # Training readings in Celsius, made up for this test: warm rooms are occupied.
    train = spark.createDataFrame([(18.0 + 6 * (i % 2), 30.0, 100.0, 500.0, 0.004, i % 2) for i in range(40)],
                                  "temperature double, humidity double, light double, co2 double, humidity_ratio double, occupancy int")
    model = fit_forest(train, numTrees=5, maxDepth=2, featureSubsetStrategy="all")
    readings = spark.createDataFrame([("2024-01-01 08:00:00", "warm", 30.0, 0.004, 500.0, 100.0, 75.2),
                                      ("2024-01-01 08:00:00", "cold", 30.0, 0.004, 500.0, 100.0, 64.4)],
                                     "timestamp string, room_id string, humidity double, humidity_ratio double, co2 double, light_level double, temperature double")
    wards = spark.createDataFrame([], "room_id string, ward_name string, site string, floor int")
    got = {r.source_room_id: (r.predictions, round(r.temperature, 6)) for r in report_rows(readings, wards, model, convert_before_scoring=True).collect()}
    assert got == {"warm": ("Occupied", 24.0), "cold": ("Not Occupied", 18.0)}


def test_empty_readings_give_an_empty_report(spark):
    from wardwatch.plans.report import report_rows

    train = spark.createDataFrame([(20.0, 30.0, 500.0 * (i % 2), 500.0, 0.004, i % 2) for i in range(20)],
                                  "temperature double, humidity double, light double, co2 double, humidity_ratio double, occupancy int")
    model = fit_forest(train, numTrees=3, maxDepth=2)
    empty = spark.createDataFrame([], "timestamp string, room_id string, humidity decimal(10,6), humidity_ratio decimal(10,6), "
                                      "co2 decimal(10,6), light_level decimal(10,6), temperature decimal(10,6)")
    wards = spark.createDataFrame([], "room_id string, ward_name string, site string, floor int")
    out = report_rows(empty, wards, model)
    assert out.count() == 0
    assert out.columns == ["source_room_id", "predictions", "timestamp", "room_id", "humidity", "humidity_ratio", "co2", "light_level", "temperature"]


def test_training_partitions_keep_their_size_as_rows_and_trees_grow(spark, monkeypatch):
    monkeypatch.setattr(model_operators, "PARTITION_BYTES", 14_000)
    parts = lambda rows, trees: model_operators.spread(spark.range(rows), trees).rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    assert parts(5, 100) == cores
    assert parts(1000 * cores, 100) == 100 * cores and parts(1000 * cores, 10) < 50 * cores
