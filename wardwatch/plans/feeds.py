"""Jobs over the topic archive (``feed_messages``): decoding, merging, quality.

The archive holds the raw records of the four sensor topics.  Jobs decode
record values with their topic's fields, merge the feeds into readings by
(reading-time text, room id), and measure the archive's health.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.times import epoch_seconds, parse_wire_time, seconds_between
from wardwatch.functions.values import fahrenheit_to_celsius, ward_name
from wardwatch.operators import align, gaps, recency
from wardwatch.operators.decode import DECODED_COLUMNS, decode_feed, decode_records, is_json_object_after_decode, json_text, stored_form
from wardwatch.operators.documents import skipped_measurements
from wardwatch.operators.fanout import feed_message
from wardwatch.operators.validation import allowlist_check, classify_records
from wardwatch.operators.wards import misnamed_rooms
from wardwatch.schemas import FEEDS, JOIN_KEYS, LIGHT, MEASURES, READING_COLUMNS, READINGS_DDL
from wardwatch.session import make_folder, run_dir
from wardwatch.sinks.tables import point_table, write_and_read, write_rejects, write_table
from wardwatch.sinks.topics import publish_to_archive
from wardwatch.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def decode_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into the flat columns of its topic's feed."""
    return decode_records(messages(spark, data_dir))


def room_allowlist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's room checked against the registry; unknown rooms are rejected.

    Disallowed records also go to a reject table with their error text.
    """
    checked = allowlist_check(decode_records(messages(spark, data_dir)), read_table(spark, data_dir, "wards"))
    root = run_dir(spark, "room_allowlist_check")
    out = write_and_read(checked.select("record_id", "room_id", "allowed", "error"), os.path.join(root, "checked"))
    write_rejects(out.where(~F.col("allowed")).select("record_id", "room_id", F.col("error").alias("reason")), os.path.join(root, "rejects"))
    return out


def conform_reading_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records converted to storage types; unstorable ones go to rejects.

    Records whose value is not a JSON object give no row at all.
    """
    decoded = decode_records(messages(spark, data_dir), keep=("record_id", "topic", "msg_value"))
    objects = decoded.where(is_json_object_after_decode(json_text("msg_value"), [F.col(c) for c in DECODED_COLUMNS])).drop("msg_value")
    root = run_dir(spark, "conform_reading_types")
    conformed = write_and_read(stored_form(objects), os.path.join(root, "conformed"))
    write_rejects(conformed.where(F.col("reject_reason").isNotNull()).select("record_id", F.col("reject_reason").alias("reason")),
                  os.path.join(root, "rejects"))
    return conformed.where(F.col("reject_reason").isNull()).select("record_id", "topic", *READING_COLUMNS)


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading-time text with its strictly parsed timestamp, read as UTC."""
    texts = decode_records(messages(spark, data_dir)).select(F.col("timestamp").alias("timestamp_text"))
    texts = texts.where(F.col("timestamp_text").isNotNull()).distinct()
    return texts.select("timestamp_text", F.timestamp_seconds(epoch_seconds(parse_wire_time("timestamp_text"))).alias("event_time"))


def feed_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the four feeds on (time text, room), showing gaps as nulls."""
    return align.merge_feeds(messages(spark, data_dir), how="full")


def _store_merged(spark: SparkSession, merged: DataFrame, job: str, table: str) -> DataFrame:
    # The merge is written once, storable rows and rejects apart.  The readings
    # table then switches to the folder of the former.
    root = run_dir(spark, job)
    conformed = stored_form(merged).withColumn("stored", F.col("reject_reason").isNull())
    write_table(conformed, os.path.join(root, "merged"), partition_by=("stored",))
    readings = make_folder(spark, os.path.join(root, "merged", "stored=true"))
    rejects = spark.read.schema(conformed.drop("stored").schema).parquet(make_folder(spark, os.path.join(root, "merged", "stored=false")))
    write_rejects(rejects.select(*READING_COLUMNS[:2], F.col("reject_reason").alias("reason")), os.path.join(root, "rejects"))
    stored = spark.read.schema(READINGS_DDL).parquet(readings)
    point_table(stored, table, readings)
    return stored


def sensor_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged readings from the whole archive at once.

    Inner join of the four feeds on exact (time text, room); storable rows
    replace the readings table in one switch, the rest go to rejects.
    """
    merged = align.merge_feeds(messages(spark, data_dir), how="inner")
    return _store_merged(spark, merged, "sensor_merge_batch", "merged_readings")


def dedup_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds after dropping resent copies: one reading per time and room.

    Keys whose time text does not parse strictly are dropped before the join.
    """
    keep = parse_wire_time("timestamp").isNotNull()
    merged = align.merge_feeds_deduplicated(messages(spark, data_dir), keep)
    return _store_merged(spark, merged, "dedup_feed_join", "deduplicated_readings")


def feed_coverage_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: distinct reading times each feed delivered, and times complete in all four."""
    decoded = decode_records(messages(spark, data_dir)).where(F.col("room_id").isNotNull())
    per_time = decoded.groupBy("room_id", "timestamp").agg(
        *[F.max(F.when(F.col("topic") == s.topic, 1).otherwise(0)).alias(s.topic) for s in FEEDS])
    counted = F.col("timestamp").isNotNull()
    names = {"moisturemate": "n_moisture", "carbonsense": "n_carbon", "luxmeter": "n_light", "smartthermo": "n_thermo"}
    complete = F.least(*[F.col(s.topic) for s in FEEDS])
    per_room = per_time.groupBy("room_id").agg(
        *[F.sum(F.when(counted, F.col(t)).otherwise(0)).cast("bigint").alias(n) for t, n in names.items()],
        F.sum(F.when(counted, complete).otherwise(0)).cast("bigint").alias("n_complete"))
    return per_room


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic by first defect; defective records go to quarantine.

    One classification pass writes only the defective records (with
    their reasons).  Their counts come from that small table; ``ok``
    counts are each topic's total, which needs only the topic column and no
    JSON parsing, less its defects.  Nothing as large as the archive is
    cached or written twice.
    """
    msgs = messages(spark, data_dir)
    classified = classify_records(msgs, read_table(spark, data_dir, "wards"))
    quarantine_path = os.path.join(run_dir(spark, "feed_validation_report"), "quarantine")
    quarantine = classified.where(F.col("reason") != "ok").select("record_id", "topic", "topic_partition", "topic_offset", "msg_key", "msg_value", "broker_ts", "reason")
    write_rejects(quarantine, quarantine_path)
    defects = spark.read.parquet(quarantine_path).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    per_topic_defects = defects.groupBy("topic").agg(F.sum("messages").alias("bad"))
    ok = (totals.join(per_topic_defects, "topic", "left")
          .select("topic", F.lit("ok").alias("reason"), (F.col("total") - F.coalesce(F.col("bad"), F.lit(0))).alias("messages"))
          .where(F.col("messages") > 0))
    return defects.unionByName(ok).select("topic", "reason", F.col("messages").cast("bigint"))


def feed_message_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, distinct (key, value) byte pairs, and resent copies.

    Two aggregations with map-side combining, so a much-resent message never
    gathers its copies in one task.  Combining holds a task's distinct pairs in
    memory, so the records are first dealt out in parts of bounded size,
    however large the archive's files are.
    """
    dealt = messages(spark, data_dir).select("record_id", "topic", "msg_key", "msg_value").hint("rebalance", "record_id")
    pairs = dealt.groupBy("topic", "msg_key", "msg_value").agg(F.count(F.lit(1)).alias("n"))
    per_topic = pairs.groupBy("topic").agg(F.sum("n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("distinct_messages"))
    return per_topic.withColumn("resent", F.col("messages") - F.col("distinct_messages"))


def unregistered_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room ids reporting through the feeds but absent from the registry.

    Records are first reduced to one row per room, so the registry check
    joins rooms, not records.
    """
    decoded = decode_records(messages(spark, data_dir), keep=("broker_ts", "topic")).where(F.col("room_id").isNotNull())
    per_room = decoded.groupBy("room_id").agg(F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
    wards = read_table(spark, data_dir, "wards").select("room_id").where(F.col("room_id").isNotNull())
    return per_room.join(wards, "room_id", "left_anti")


def message_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: how late records reach the broker after their reading time.

    Quantiles are approximate (Greenwald-Khanna sketches merged across tasks,
    rank error below 0.1%), count and maximum exact.
    """
    decoded = decode_records(messages(spark, data_dir), keep=("topic", "broker_ts"))
    timed = decoded.select("topic", seconds_between("broker_ts", parse_wire_time("timestamp")).alias("lateness")).where(F.col("lateness").isNotNull())
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], 1000)
    out = timed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lateness").alias("max_lateness"))
    return out.select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_lateness")


def daily_active_rooms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day, an estimate (HyperLogLog++, 1% error) of rooms reporting."""
    decoded = decode_records(messages(spark, data_dir), keep=("topic",))
    day = F.to_date(parse_wire_time("timestamp"))
    rows = decoded.select("topic", day.alias("day"), "room_id").where(F.col("room_id").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("topic", "day").agg(F.approx_count_distinct("room_id", 0.01).cast("double").alias("rooms_estimate"))


def latest_ward_readings_celsius(records: DataFrame) -> DataFrame:
    """The latest complete reading of each room, under its ward name, in Celsius.

    ``records`` are topic records (topic, msg_value).  The four feeds are
    decoded and inner-joined, so a reading counts only when all four sensors
    delivered it; the newest one per room is kept, the room id is mapped to
    its ward name (home rooms by the default mapping, others unchanged) and
    the temperature converted from Fahrenheit.
    """
    merged = align.merge_feeds(records, how="inner")
    timed = merged.withColumn("ts", parse_wire_time("timestamp")).withColumn(recency.TIME, F.col("ts"))
    latest = recency.latest_per_room(timed, ["ts", "room_id", "timestamp", *MEASURES])
    return latest.select(F.col("ts").cast("timestamp").alias("ts"), ward_name("room_id").alias("room_id"), *[m for m in MEASURES if m != "temperature"],
                         fahrenheit_to_celsius("temperature").alias("temperature"))


def merge_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many merged readings the store rejects, by the first unstorable measure.

    A sensor sending error codes (10000 and above) or NaN shows up here as a
    growing count for its measure.
    """
    conformed = stored_form(align.merge_feeds(messages(spark, data_dir), how="inner"))
    rejected = conformed.where(F.col("reject_reason").isNotNull())
    return rejected.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def gap_filled_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feeds merged without losing a reading when one sensor's message is missing.

    One row per room and reading time found in any feed; each measure is its
    last sound value of the 15 minutes up to then.
    """
    return gaps.carried_forward(gaps.sound_values(messages(spark, data_dir)))


def light_history_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light readings that polling skipped, recovered from the polled histories.

    Polling forwards a document's last measurement only.  The others that the
    topic lacks are published as luxmeter records keyed by room, under the
    run's folder, so that they can still be merged.
    """
    missed = skipped_measurements(read_table(spark, data_dir, "light_responses"), decode_feed(messages(spark, data_dir), LIGHT))
    root = run_dir(spark, "light_history_recovery")
    missed = write_and_read(missed, os.path.join(root, "recovered"))
    publish_to_archive(missed.select(F.lit(LIGHT.topic).alias("topic"), F.encode("room_id", "UTF-8").alias("msg_key"), F.encode(feed_message(LIGHT), "UTF-8").alias("msg_value")), os.path.join(root, "topics"))
    return missed


def store_gap_backfill(spark: SparkSession, data_dir: str, table: str = "backfilled_readings") -> DataFrame:
    """Merged readings of the archive that the stored readings lack, for example after an outage.

    A reading counts as stored if its time and room are, whatever its measures.
    The missing ones are appended to ``table``, which is created under the
    run's folder if it doesn't exist.
    """
    merged = align.merge_feeds_deduplicated(messages(spark, data_dir), parse_wire_time("timestamp").isNotNull())
    merged = stored_form(merged).where(F.col("reject_reason").isNull()).select(*READING_COLUMNS)
    stored = read_table(spark, data_dir, "room_readings").select(*JOIN_KEYS)
    root = run_dir(spark, "store_gap_backfill")
    missing = write_and_read(merged.join(stored, list(JOIN_KEYS), "left_anti"), os.path.join(root, "missing"))
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, make_folder(spark, os.path.join(root, "readings")), "parquet", missing.schema)
    missing.write.insertInto(table)
    return missing


def misnamed_room_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose room is a registered one written differently, with the registered id.

    They are published anew under the run's folder, with that id in the key
    and in the value's room_id, so that their readings merge.  The rest of
    the value stays as it was sent.
    """
    decoded = decode_records(messages(spark, data_dir), keep=("record_id", "topic", "msg_value")).where(F.col("room_id").isNotNull())
    rooms = misnamed_rooms(decoded, read_table(spark, data_dir, "wards"))
    root = run_dir(spark, "misnamed_room_repair")
    found = write_and_read(decoded.join(rooms, "room_id").select("record_id", "topic", "room_id", "registered_id", "msg_value"), os.path.join(root, "misnamed"))
    as_json = F.regexp_extract(F.to_json(F.struct("registered_id")), r'^\{"registered_id":(.*)\}$', 1)
    renamed = F.regexp_replace(json_text(), F.lit(r'("room_id"\s*:\s*)"(?:[^"\\]|\\.)*"'), F.concat(F.lit("$1"), F.regexp_replace(as_json, r"([\\$])", r"\\$1")))
    publish_to_archive(found.select("topic", F.encode("registered_id", "UTF-8").alias("msg_key"), F.encode(renamed, "UTF-8").alias("msg_value")), os.path.join(root, "topics"))
    return found.drop("msg_value")
