"""Jobs over the stored readings table (``room_readings``) and the room registry.

Each job takes the session and the data folder and returns a DataFrame; jobs
that also write something (a replaced table, topic records, snapshot files)
write it under a fresh run folder of the shared checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.times import epoch_seconds, file_tick, format_stored_time, format_wire_time, hour_start, minute_tick, parse_stored_time
from wardwatch.functions.values import fahrenheit_to_celsius
from wardwatch.operators import recency
from wardwatch.operators.fanout import feed_records, split_by_feed
from wardwatch.operators.wards import with_display_name
from wardwatch.schemas import MEASURES, READING_COLUMNS, SERVING_FEATURES, FEATURES
from wardwatch.session import run_dir
from wardwatch.sinks.snapshots import export_minute_snapshots
from wardwatch.sinks.tables import publish_version, write_and_read
from wardwatch.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings with the parsed time ``_time`` added."""
    return recency.with_reading_time(read_table(spark, data_dir, "room_readings"))


def latest_reading_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's newest stored reading, as the whole stored row."""
    return recency.latest_per_room(readings(spark, data_dir), READING_COLUMNS)


def last_15_readings_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's 15 most recent stored readings (all if fewer), rank 1 newest."""
    ranked = recency.last_n_per_room(readings(spark, data_dir), 15)
    return ranked.select(*READING_COLUMNS, F.col("rank").cast("int"))


def light_history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's recent light readings nested into one document, oldest first."""
    return recency.history_documents(readings(spark, data_dir), "light_level", 15)


def recent_tick_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the readings of the 15 newest distinct reading times across rooms."""
    return recency.retain_recent_ticks(readings(spark, data_dir), 15).select(*READING_COLUMNS)


def evicted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times evicted by keeping only the 15 newest distinct ones."""
    gone = recency.evicted_ticks(readings(spark, data_dir), 15)
    return gone.select(format_stored_time(recency.TIME).alias("timestamp"))


def minute_aligned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per room and minute: the minute's latest, with its row count."""
    df = readings(spark, data_dir).where(F.col("room_id").isNotNull() & F.col(recency.TIME).isNotNull())
    df = df.withColumn("tick", minute_tick(recency.TIME))
    out = recency.latest_per_key(df, ["room_id", "tick"], list(MEASURES), extra_aggs=[F.count(F.lit(1)).alias("n_readings")])
    return out.select("room_id", "tick", *MEASURES, "n_readings")


def minute_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored time text with its minute tick (null if unparseable)."""
    df = read_table(spark, data_dir, "room_readings").select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return df.select("timestamp", minute_tick(parse_stored_time("timestamp")).alias("tick"))


def celsius_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its temperature converted to Celsius."""
    df = read_table(spark, data_dir, "room_readings")
    return df.select("timestamp", "room_id", "temperature", fahrenheit_to_celsius("temperature").alias("temperature_c"))


def _rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "room_readings")
    return df.select("room_id").where(F.col("room_id").isNotNull()).distinct()


def ward_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored room id with its ward display name (unmapped ids unchanged)."""
    named = with_display_name(_rooms(spark, data_dir), read_table(spark, data_dir, "wards"), out_col="ward_name")
    return named.select("room_id", "ward_name")


def report_ward_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ward display names of the reporting rooms, for a selector."""
    named = with_display_name(_rooms(spark, data_dir), read_table(spark, data_dir, "wards"))
    return named.select(F.col("display_name").alias("room_id")).distinct()


def readings_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with replayed duplicates removed; the deduplicated table replaces the old.

    The new version is written in full before the ``readings_deduplicated``
    view switches to it.
    """
    deduped = read_table(spark, data_dir, "room_readings").dropDuplicates()
    root = run_dir(spark, "readings_replay_dedup")
    path = publish_version(deduped, root, "readings_deduplicated")
    return spark.read.parquet(path).select(*READING_COLUMNS)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room-time keys holding two or more different stored readings.

    Two aggregations with map-side combining: first per (key, measures), then
    per key, so a key with many copies never gathers its rows in one place.
    """
    df = read_table(spark, data_dir, "room_readings").where(F.col("timestamp").isNotNull() & F.col("room_id").isNotNull())
    versions = df.groupBy("timestamp", "room_id", *MEASURES).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("timestamp", "room_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("copies"))
    return per_key.where(F.col("versions") >= 2).select("timestamp", "room_id", "versions", F.col("copies").cast("bigint"))


def split_readings_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wide reading as one long row per measure, tagged with its feed."""
    return split_by_feed(read_table(spark, data_dir, "room_readings"))


def readings_to_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four per-sensor topic records of every stored reading.

    Records are written to a table partitioned by topic (one folder per
    topic, as a topic archive is laid out) and returned from there.
    """
    records = feed_records(read_table(spark, data_dir, "room_readings"))
    path = os.path.join(run_dir(spark, "readings_to_feed_records"), "topics")
    return write_and_read(records, path, partition_by=["topic"])


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reading's feature vector, in the model's training order."""
    df = read_table(spark, data_dir, "room_readings")
    features = F.array(*[F.col(SERVING_FEATURES[f]).cast("double") for f in FEATURES])
    return df.select("timestamp", "room_id", features.alias("features"))


def minute_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored temperatures exported as one headed CSV snapshot per reading time."""
    df = readings(spark, data_dir).where(F.col(recency.TIME).isNotNull())
    rows = df.select(
        file_tick(recency.TIME).alias("tick"),
        format_wire_time(recency.TIME).alias("timestamp"),
        "room_id",
        F.col("temperature").cast("double").alias("temperature"),
    )
    root = os.path.join(run_dir(spark, "minute_snapshot_export"), "snapshots")
    return export_minute_snapshots(rows, root)


def room_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day: minutes with at least one stored reading, and their share of the day.

    A sensor that drops out shows as a day with few minutes.  Rows with no
    room or no parseable time are left out.
    """
    df = readings(spark, data_dir).where(F.col("room_id").isNotNull() & F.col(recency.TIME).isNotNull())
    minutes = df.select("room_id", F.to_date(recency.TIME).alias("day"), minute_tick(recency.TIME).alias("m")).distinct()
    per_day = minutes.groupBy("room_id", "day").agg(F.count(F.lit(1)).alias("minutes"))
    return per_day.withColumn("uptime", F.col("minutes") / F.lit(1440.0))


def stale_rooms(spark: SparkSession, data_dir: str, max_lag_minutes: float = 15.0) -> DataFrame:
    """Rooms whose latest stored reading lags the newest reading of any room by more than ``max_lag_minutes``.

    The newest time overall is a single value, fetched once and used as a
    literal in the per-room comparison.
    """
    df = readings(spark, data_dir).where(F.col("room_id").isNotNull() & F.col(recency.TIME).isNotNull())
    last = df.groupBy("room_id").agg(F.max(recency.TIME).alias("_last"))
    newest = df.agg(epoch_seconds(F.max(recency.TIME)).alias("t")).first()["t"]
    if newest is None:
        return last.select("room_id", F.lit(None).cast("string").alias("last_seen"), F.lit(None).cast("double").alias("minutes_behind")).where(F.lit(False))
    lag = (F.lit(newest) - epoch_seconds("_last")) / F.lit(60.0)
    out = last.select("room_id", format_stored_time("_last").alias("last_seen"), lag.alias("minutes_behind"))
    return out.where(F.col("minutes_behind") > F.lit(max_lag_minutes))


def ward_climate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and hour: rooms, distinct readings and mean measures, temperature in Celsius.

    Readings are reduced to one row per room and hour before the registry
    join, so trends can be drawn without scanning every reading.
    """
    rows = readings(spark, data_dir).where(F.col("room_id").isNotNull() & F.col(recency.TIME).isNotNull()).select(*READING_COLUMNS, recency.TIME).distinct()
    sums = [a for m in MEASURES for a in (F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n"))]
    per_room = rows.groupBy("room_id", hour_start(recency.TIME).alias("hour")).agg(F.count("*").alias("n"), *sums)
    named = with_display_name(per_room, read_table(spark, data_dir, "wards"), out_col="ward")
    mean = lambda m: F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(f"{m}_n"))
    hourly = named.groupBy("ward", "hour").agg(F.count("*").alias("rooms"), F.sum("n").alias("readings"), *[mean(m).alias(m) for m in MEASURES])
    return hourly.withColumn("temperature", fahrenheit_to_celsius("temperature"))
