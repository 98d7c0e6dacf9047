"""Live scoring of stored readings and the maintained current-status table.

``stream_score_readings`` scores every reading as it arrives.
``current_status_stream`` keeps one row per room: a streaming aggregation
holds each room's latest reading in the state store (so an older reading
arriving late never replaces a newer one, and a restart resumes from the
checkpointed state), and each micro-batch rewrites the table's buckets of the
rooms it changed, scored with the session's occupancy model.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import recency
from wardwatch.operators.model import predict_readings
from wardwatch.operators.wards import with_display_name
from wardwatch.plans.occupancy import trained_model
from wardwatch.plans.report import REPORT_COLUMNS, report_layout
from wardwatch.schemas import READING_COLUMNS
from wardwatch.session import is_folder, remove_folder, run_dir
from wardwatch.sources.tables import read_stream_table, read_table
from wardwatch.streaming.runner import run_until_caught_up

STATUS_VERSION, BUCKET = "status_version", "bucket"
#: Parts of the status table that are rewritten by themselves.
BUCKETS = 64


def start_stream_scoring(readings: DataFrame, model: PipelineModel, out_path: str, checkpoint: str, **kwargs):
    """Append every arriving reading with its predicted class to ``out_path``."""
    scored = predict_readings(model, readings.select(*READING_COLUMNS))
    return run_until_caught_up(scored, None, checkpoint, sink_path=out_path, **kwargs)


def stream_score_readings(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Score the stored readings as a stream; rows with a null feature get a null class."""
    root = state or run_dir(spark, "stream_score_readings")
    out = os.path.join(root, "scored")
    start_stream_scoring(read_stream_table(spark, data_dir, "room_readings"), trained_model(spark, data_dir), out, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def latest_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregation: each room's latest reading so far."""
    rows = recency.with_reading_time(readings.select(*READING_COLUMNS))
    return recency.latest_per_room(rows, READING_COLUMNS)


def read_status(spark: SparkSession, status_root: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
    """The newest rows of a status table, or None while it has none yet.

    ``before`` leaves out what that batch and later ones wrote; ``buckets``
    reads only these.
    """
    if not is_folder(spark, status_root):
        return None
    versions = spark.read.parquet(status_root)
    if before is not None:
        versions = versions.where(F.col(STATUS_VERSION) < before)
    if buckets is not None:
        versions = versions.where(F.col(BUCKET).isin(buckets))
    # One row per bucket.
    newest = versions.groupBy(BUCKET).agg(F.max(STATUS_VERSION).alias(STATUS_VERSION))
    return versions.join(F.broadcast(newest), [BUCKET, STATUS_VERSION], "left_semi").select(*REPORT_COLUMNS)


def status_updater(spark: SparkSession, wards: DataFrame, model: PipelineModel, status_root: str):
    """A ``foreachBatch`` function merging changed rooms into the status table.

    Rooms are spread over ``BUCKETS`` by a hash of their id.  Each batch writes
    a new version of the buckets in which a room changed: their other rooms'
    previous rows and the rescored rooms.  The previous version is the newest
    one older than the batch, so a replayed batch recomputes the same version
    and overwrites it; readers take the newest version of each bucket.  Of a
    bucket's versions that this run wrote, the two newest stay, so a reader
    that has just begun can finish.
    """
    written: dict[int, list[str]] = {}

    def update(changed: DataFrame, batch_id: int) -> None:
        # The rescored rooms are staged first, so the merge below reads plain
        # files rather than two branches of the same micro-batch plan.
        staged = os.path.join(status_root + "_changes", f"batch={batch_id}")
        fresh = report_layout(predict_readings(model, with_display_name(changed, wards)), True).select(*REPORT_COLUMNS)
        fresh.write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        bucket = F.pmod(F.xxhash64("source_room_id"), F.lit(BUCKETS)).cast("int").alias(BUCKET)
        buckets = [row[0] for row in fresh.select(bucket).distinct().collect()]
        previous = read_status(spark, status_root, batch_id, buckets)
        if previous is not None:
            kept = previous.join(fresh.select("source_room_id"), "source_room_id", "left_anti")
            fresh = kept.select(*REPORT_COLUMNS).unionByName(fresh)
        version = os.path.join(status_root, f"{STATUS_VERSION}={batch_id}")
        fresh.select("*", bucket).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(version)
        remove_folder(spark, staged)
        for number in buckets:
            versions = written.setdefault(number, [])
            versions.append(os.path.join(version, f"{BUCKET}={number}"))
            if len(versions) > 2:
                remove_folder(spark, versions.pop(0))
    return update


def start_current_status(readings: DataFrame, wards: DataFrame, model: PipelineModel, status_root: str, checkpoint: str, **kwargs):
    """Maintain the current-status table from a stream of stored readings."""
    spark = readings.sparkSession
    return run_until_caught_up(latest_state(readings), status_updater(spark, wards, model, status_root), checkpoint, output_mode="update", **kwargs)


def current_status_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Each room's current reading and predicted status, maintained as readings stream in."""
    root = state or run_dir(spark, "current_status_stream")
    status = os.path.join(root, "status")
    start_current_status(read_stream_table(spark, data_dir, "room_readings"), read_table(spark, data_dir, "wards"),
                         trained_model(spark, data_dir), status, os.path.join(root, "checkpoint"))
    return read_status(spark, status)
