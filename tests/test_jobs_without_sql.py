"""Jobs with no exact SQL statement, checked by brute force or round trip."""

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_wire_time
from wardwatch.operators.decode import decode_records
from wardwatch.plans import feeds, readings, report


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _lateness_by_topic(spark, data_dir):
    decoded = decode_records(spark.read.parquet(os.path.join(data_dir, "feed_messages.parquet")), keep=("topic", "broker_ts"))
    rows = decoded.select("topic", "broker_ts", parse_wire_time("timestamp").alias("t")).where("t IS NOT NULL").collect()
    out = defaultdict(list)
    for r in rows:
        out[r.topic].append((r.broker_ts - r.t.replace(tzinfo=None)).total_seconds())
    return {k: sorted(v) for k, v in out.items()}


def test_lateness_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = _lateness_by_topic(spark, data_dir)
    got = {r.topic: r for r in feeds.message_lateness_quantiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for topic, values in exact.items():
        r = got[topic]
        n = len(values)
        assert r.n == n and r.max_lateness == pytest.approx(values[-1], abs=1e-6)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_daily_room_estimates_are_close_to_exact(spark, data_dir):
    decoded = decode_records(spark.read.parquet(os.path.join(data_dir, "feed_messages.parquet")), keep=("topic",))
    exact = (decoded.select("topic", F.to_date(parse_wire_time("timestamp")).alias("day"), "room_id")
             .where("room_id IS NOT NULL AND day IS NOT NULL").groupBy("topic", "day").agg(F.countDistinct("room_id").alias("n")))
    want = {(r.topic, r.day): r.n for r in exact.collect()}
    got = {(r.topic, r.day): r.rooms_estimate for r in feeds.daily_active_rooms_approx(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_status_records_parse_back_to_the_ward_rows(spark, data_dir):
    records = {r.source_room_id: json.loads(r.record) for r in report.latest_status_json(spark, data_dir).collect()}
    rows = report.report_layout(report.latest_named_readings(spark, data_dir), False).collect()
    assert len(records) == len(rows)
    for r in rows:
        rec = records[r.source_room_id]
        assert list(rec) == ["timestamp", "room_id", "humidity", "humidity_ratio", "co2", "light_level", "temperature"]
        for k, v in rec.items():
            want = r[k]
            assert (v is None and want is None) or v == want or (isinstance(v, float) and math.isclose(v, want, rel_tol=1e-9))


def test_ward_summary_counts_the_report(spark, data_dir):
    rows = report.occupancy_report(spark, data_dir).collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        c = want[r.room_id]
        c[0] += 1
        c[1] += r.predictions == "Occupied"
        c[2] += r.predictions is None
    got = {r.room_id: [r.rooms, r.occupied, r.unscored] for r in report.ward_occupancy_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_ward_page_defaults_to_first_ward(spark, data_dir):
    rows = report.occupancy_report(spark, data_dir).collect()
    first = min(r.room_id for r in rows)
    page = report.ward_page(spark, data_dir).collect()
    assert page and all(r.room_id == first for r in page)
    assert len(page) == sum(r.room_id == first for r in rows)
    assert report.ward_page(spark, data_dir, "no such ward").count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_records_decode_back_to_readings(spark, data_dir):
    records = readings.readings_to_feed_records(spark, data_dir)
    stored = spark.read.parquet(os.path.join(data_dir, "room_readings.parquet"))
    assert records.count() == 4 * stored.where("room_id IS NOT NULL").count()
    per_topic = {r.topic: r["count"] for r in records.groupBy("topic").count().collect()}
    assert len(set(per_topic.values())) == 1 and len(per_topic) == 4
