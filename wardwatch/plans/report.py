"""Status report jobs: each room's latest reading with ward name, Celsius and
predicted occupancy, one ward's page, a per-ward summary and JSON export.

The report is one lazy plan: latest row per room (an aggregation, so a busy
room costs no more than a quiet one), the registry join for display names,
scoring with the session's occupancy model, then renaming and conversion.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.values import fahrenheit_to_celsius, occupancy_label
from wardwatch.operators import recency
from wardwatch.operators.model import predict, predict_readings
from wardwatch.operators.wards import with_display_name
from wardwatch.plans.occupancy import trained_model
from wardwatch.plans.readings import report_ward_list
from wardwatch.schemas import MEASURES, READING_COLUMNS, SERVING_FEATURES
from wardwatch.session import run_dir
from wardwatch.sources.tables import read_table

REPORT_COLUMNS = ("source_room_id", "predictions", "timestamp", "room_id") + MEASURES


def latest_named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's latest stored row with its ward display name (``display_name``)."""
    rows = recency.with_reading_time(read_table(spark, data_dir, "room_readings"))
    latest = recency.latest_per_room(rows, READING_COLUMNS)
    return with_display_name(latest, read_table(spark, data_dir, "wards"))


def report_layout(df: DataFrame, with_prediction: bool) -> DataFrame:
    """Rows in report layout: source room id, status (with ``with_prediction``),
    stored time, ward name, measures as double and the temperature in Celsius,
    converted after scoring."""
    cols = [F.col("room_id").alias("source_room_id")]
    if with_prediction:
        cols.append(occupancy_label("prediction").alias("predictions"))
    cols += [F.col("timestamp"), F.col("display_name").alias("room_id")]
    cols += [F.col(m).cast("double").alias(m) for m in MEASURES if m != "temperature"]
    cols.append(fahrenheit_to_celsius("temperature").alias("temperature"))
    return df.select(*cols)


def report_rows(readings: DataFrame, wards: DataFrame, model, convert_before_scoring: bool = False) -> DataFrame:
    """The status report over given readings and registry with a given model.

    By default the model scores the stored (Fahrenheit) temperature and the
    report converts it afterwards.  A model trained on Celsius readings needs
    ``convert_before_scoring=True``, which scores the converted temperature.
    """
    latest = recency.latest_per_room(recency.with_reading_time(readings), READING_COLUMNS)
    named = with_display_name(latest, wards)
    if not convert_before_scoring:
        return report_layout(predict_readings(model, named), True)
    celsius = named.withColumn("_temperature_c", fahrenheit_to_celsius("temperature"))
    scored = predict(model, celsius, {**SERVING_FEATURES, "temperature": "_temperature_c"})
    return report_layout(scored.drop("_temperature_c"), True)


def occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's latest reading with predicted status, ward name and Celsius."""
    model = trained_model(spark, data_dir)
    return report_rows(read_table(spark, data_dir, "room_readings"), read_table(spark, data_dir, "wards"), model)


def _ward_readings(spark: SparkSession, data_dir: str, ward: str | None) -> DataFrame:
    """The stored readings of one ward's rooms; without a ward, of the first one by name.

    The ward's rooms are found first, in the registry, so that only their
    readings are aggregated and scored.
    """
    wards = read_table(spark, data_dir, "wards")
    if not ward:
        ward = report_ward_list(spark, data_dir).agg(F.min("room_id")).first()[0]
    named = wards.where(F.col("ward_name") == F.lit(ward)).select("room_id")
    # A room without a ward name in the registry goes by its own id.
    unnamed = spark.range(1).select(F.lit(ward).alias("room_id")).join(wards.where(F.col("ward_name").isNotNull()), "room_id", "left_anti")
    return read_table(spark, data_dir, "room_readings").join(named.union(unnamed), "room_id", "left_semi")


def ward_page(spark: SparkSession, data_dir: str, ward: str | None = None) -> DataFrame:
    """One ward's report rows (default: the first ward by name); exported as JSON.

    The rows are also written as JSON records, nulls included, for the page.
    """
    page = report_rows(_ward_readings(spark, data_dir, ward), read_table(spark, data_dir, "wards"), trained_model(spark, data_dir)).select(*REPORT_COLUMNS)
    path = os.path.join(run_dir(spark, "ward_page"), "page")
    page.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(page.schema).json(path)


def select_ward(spark: SparkSession, data_dir: str, ward: str | None = None) -> DataFrame:
    """Latest readings of one ward's rooms with ward names and Celsius (no scoring)."""
    latest = recency.latest_per_room(recency.with_reading_time(_ward_readings(spark, data_dir, ward)), READING_COLUMNS)
    return report_layout(with_display_name(latest, read_table(spark, data_dir, "wards")), False)


def ward_occupancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward: rooms, rooms predicted occupied, and rooms that could not be scored."""
    report = occupancy_report(spark, data_dir)
    return report.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count_if(F.col("predictions") == "Occupied").alias("occupied"),
        F.count_if(F.col("predictions").isNull()).alias("unscored"),
    )


def latest_status_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's latest reading as a JSON record for the status page.

    Records carry the stored time, the ward name, the measures and the Celsius
    temperature; nulls are written, never omitted.  They are also written as
    JSON lines.
    """
    rows = report_layout(latest_named_readings(spark, data_dir), False)
    record = F.to_json(F.struct(*[F.col(c) for c in ("timestamp", "room_id") + MEASURES]), {"ignoreNullFields": "false"})
    out = rows.select("source_room_id", record.alias("record"))
    path = os.path.join(run_dir(spark, "latest_status_json"), "records")
    out.select("record").write.mode("overwrite").text(path)
    return out
