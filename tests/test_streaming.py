"""Streams equal batches; restarts neither lose nor repeat; late data."""

import json
import os
from datetime import datetime, timedelta

from wardwatch.operators import align
from wardwatch.operators.decode import stored_form
from wardwatch.operators.model import fit_forest
from wardwatch.plans.report import report_rows
from wardwatch.streaming.merge import read_merged, start_sensor_merge, start_watermarked_merge, watermarked_feed_join
from wardwatch.streaming.status import read_status, start_current_status

RECORD_DDL = "record_id bigint, topic string, topic_partition int, topic_offset bigint, msg_key binary, msg_value binary, broker_ts timestamp_ntz"
READINGS_DDL = "timestamp string, room_id string, humidity decimal(10,6), humidity_ratio decimal(10,6), co2 decimal(10,6), light_level decimal(10,6), temperature decimal(10,6)"


def reading_records(start_id, minute, room="kitchen"):
    ts = f"2024-01-01T00:{minute:02d}:00"
    values = {
        "moisturemate": {"timestamp": ts, "room_id": room, "humidity": 20.0 + minute, "humidity_ratio": 0.004},
        "carbonsense": {"timestamp": ts, "room_id": room, "co2": 500.0 + minute},
        "luxmeter": {"room_id": room, "timestamp": ts, "light_level": 10.0 * minute},
        "smartthermo": {"timestamp": ts, "room_id": room, "temperature": 68.0},
    }
    return [(start_id + i, t, 0, start_id + i, room.encode(), json.dumps(v).encode(), None) for i, (t, v) in enumerate(values.items())]


def land(spark, folder, name, rows, ddl=RECORD_DDL):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder, ddl=RECORD_DDL, **opts):
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)


def test_stream_merge_equals_batch_and_restarts_cleanly(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, "f1", reading_records(0, 1) + reading_records(10, 2))
    out, rej, ck = (os.path.join(scratch, d) for d in ("readings", "rejects", "ck"))
    start_sensor_merge(stream_of(spark, landing), out, rej, ck)
    first = read_merged(spark, out)
    batch = stored_form(align.merge_feeds(spark.read.option("recursiveFileLookup", "true").parquet(landing), "inner")).drop("reject_reason")
    assert first.count() == 2 and first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    start_sensor_merge(stream_of(spark, landing), out, rej, ck)
    assert read_merged(spark, out).count() == 2
    land(spark, landing, "f2", reading_records(20, 3))
    start_sensor_merge(stream_of(spark, landing), out, rej, ck)
    assert sorted(r.timestamp for r in read_merged(spark, out).collect()) == [
        "2024-01-01 00:01:00", "2024-01-01 00:02:00", "2024-01-01 00:03:00"]


def test_repeats_in_later_batches_multiply_without_join_state(spark, scratch):
    landing, (out, rej, ck) = os.path.join(scratch, "landing"), (os.path.join(scratch, d) for d in ("readings", "rejects", "ck"))
    first, again = reading_records(0, 1), reading_records(10, 1)
    for name, rows in {"a": first[:3] + again[:1] + reading_records(20, 9), "b": first[3:] + again[1:2], "c": again[2:], "d": reading_records(30, 5)}.items():
        land(spark, landing, name, rows)
        start_sensor_merge(stream_of(spark, landing), out, rej, ck)
    batch = stored_form(align.merge_feeds(spark.read.option("recursiveFileLookup", "true").parquet(landing))).drop("reject_reason")
    got = read_merged(spark, out)
    assert got.count() == 18 and got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    # The executors hold no state between micro-batches.
    assert not os.path.exists(os.path.join(ck, "state"))


def test_late_reading_joins_without_watermark_and_drops_with_one(spark, scratch):
    landing = os.path.join(scratch, "landing")
    late = reading_records(20, 2)
    land(spark, landing, "a", reading_records(0, 50))
    land(spark, landing, "b", reading_records(10, 55))
    land(spark, landing, "c", late[:2])
    land(spark, landing, "d", late[2:])
    out, rej, ck = (os.path.join(scratch, d) for d in ("plain", "rejects", "ck1"))
    start_sensor_merge(stream_of(spark, landing, maxFilesPerTrigger=1), out, rej, ck)
    assert read_merged(spark, out).count() == 3
    wm_out = os.path.join(scratch, "watermarked")
    start_watermarked_merge(stream_of(spark, landing, maxFilesPerTrigger=1), wm_out, os.path.join(scratch, "ck2"))
    kept = {r.timestamp for r in spark.read.parquet(wm_out).collect()}
    assert kept == {"2024-01-01 00:50:00", "2024-01-01 00:55:00"}


def test_a_watermarked_merge_keeps_only_what_can_still_join(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "readings", "ck"))
    first, again = reading_records(0, 50), reading_records(10, 50)
    for name, rows in {"a": reading_records(20, 10) + first[:3], "b": first[3:] + again[:1], "c": reading_records(30, 30), "d": reading_records(40, 55)}.items():
        land(spark, landing, name, rows)
        start_watermarked_merge(stream_of(spark, landing), out, ck)
    # The second half of minute 50 joins the kept first half; minute 30 comes too late.
    assert sorted(r.timestamp[14:16] for r in spark.read.parquet(out).collect()) == ["10", "50", "50", "55"]
    kept = spark.read.parquet(f"{ck}-kept/ingest_batch=3")
    assert sorted(r.timestamp[14:16] for r in kept.collect()) == ["50"] * 5 + ["55"] * 4
    # The executors hold no state between micro-batches.
    assert not os.path.exists(os.path.join(ck, "state"))


def test_an_archive_is_admitted_by_arrival_so_that_late_readings_drop(spark, scratch):
    def arrived(start_id, minute, delay):
        at = datetime(2024, 1, 1, 0, minute) + delay
        return [(*r[:-1], at) for r in reading_records(start_id, minute)]

    at_once = timedelta(seconds=5)
    rows = arrived(0, 10, at_once) + arrived(10, 12, timedelta(minutes=10)) + arrived(20, 14, timedelta(days=2)) + arrived(30, 21, at_once) + arrived(40, 40, at_once)
    rows += [(*r[:-1], datetime(2024, 1, 3)) for r in reading_records(50, 59)]
    spark.createDataFrame(rows[::-1], RECORD_DDL).coalesce(1).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    merged = lambda: sorted(r.timestamp[14:16] for r in watermarked_feed_join(spark, scratch, state=f"{scratch}/state", stretch="1 minute").collect())
    assert merged() == ["10", "12", "21", "40", "59"]
    assert merged() == ["10", "12", "21", "40", "59"]


def test_current_status_keeps_newest_and_equals_report(spark, scratch):
    train = spark.createDataFrame([(68.0, 25.0, 500.0 * (i % 2), 450.0 + 400 * (i % 2), 0.004, i % 2) for i in range(40)],
                                  "temperature double, humidity double, light double, co2 double, humidity_ratio double, occupancy int")
    model = fit_forest(train, numTrees=5, maxDepth=3)
    wards = spark.createDataFrame([("kitchen", "Pediatrics", None, None)], "room_id string, ward_name string, site string, floor int")
    landing = os.path.join(scratch, "landing")
    newer = [("2024-01-01 08:05:00", "kitchen", 25, 0.004, 900, 500, 70), ("2024-01-01 08:00:00", "h01-icu-101", 25, 0.004, 450, 0, None)]
    older = [("2024-01-01 08:01:00", "kitchen", 25, 0.004, 450, 0, 68), ("2024-01-01 08:02:00", "h01-icu-101", 25, 0.004, 460, 1, 69)]
    as_dec = lambda rows: [tuple(v if i < 2 or v is None else __import__("decimal").Decimal(str(v)) for i, v in enumerate(r)) for r in rows]
    land(spark, landing, "a", as_dec(newer), READINGS_DDL)
    land(spark, landing, "b", as_dec(older), READINGS_DDL)
    status_root, ck = os.path.join(scratch, "status"), os.path.join(scratch, "ck")
    start_current_status(stream_of(spark, landing, READINGS_DDL, maxFilesPerTrigger=1), wards, model, status_root, ck)
    status = read_status(spark, status_root)
    report = report_rows(spark.read.option("recursiveFileLookup", "true").parquet(landing), wards, model)
    assert status.count() == 2
    assert status.exceptAll(report).count() == 0 and report.exceptAll(status).count() == 0
    got = {r.source_room_id: r.timestamp for r in status.collect()}
    assert got == {"kitchen": "2024-01-01 08:05:00", "h01-icu-101": "2024-01-01 08:02:00"}
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(status_root) for name in names if name.endswith(".parquet")}
    before = files()
    land(spark, landing, "c", as_dec([("2024-01-01 09:00:00", "kitchen", 25, 0.004, 900, 500, 70)]), READINGS_DDL)
    start_current_status(stream_of(spark, landing, READINGS_DDL, maxFilesPerTrigger=1), wards, model, status_root, ck)
    # Only the bucket of the changed room is written again.
    assert len(files() - before) == 1
    assert {r.source_room_id: r.timestamp[11:] for r in read_status(spark, status_root).collect()} == {"kitchen": "09:00:00", "h01-icu-101": "08:02:00"}
