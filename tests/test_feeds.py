"""Decoding, merging and storing sensor feed records, on small built rows."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import align
from wardwatch.operators.decode import decode_records, stored_form
from wardwatch.operators.fanout import feed_records
from wardwatch.operators.validation import classify_records
from wardwatch.plans.feeds import feed_message_duplicates, latest_ward_readings_celsius

RECORD_DDL = "record_id bigint, topic string, msg_value binary, broker_ts timestamp_ntz"

# Readings of two rooms over two minutes; the bedroom's CO2 for 08:01 is lost.
GOLDEN = [
    ("moisturemate", {"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "humidity": 27.25, "humidity_ratio": 0.004793}),
    ("moisturemate", {"timestamp": "2024-01-01T08:00:00", "room_id": "bedroom", "humidity": 22.0, "humidity_ratio": 0.0031}),
    ("moisturemate", {"timestamp": "2024-01-01T08:01:00", "room_id": "kitchen", "humidity": 27.5, "humidity_ratio": 0.004801}),
    ("moisturemate", {"timestamp": "2024-01-01T08:01:00", "room_id": "bedroom", "humidity": 22.25, "humidity_ratio": 0.003125}),
    ("carbonsense", {"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "co2": 810.5}),
    ("carbonsense", {"timestamp": "2024-01-01T08:00:00", "room_id": "bedroom", "co2": 440.0}),
    ("carbonsense", {"timestamp": "2024-01-01T08:01:00", "room_id": "kitchen", "co2": 825.0}),
    ("luxmeter", {"room_id": "kitchen", "timestamp": "2024-01-01T08:00:00", "light_level": 430.0}),
    ("luxmeter", {"room_id": "bedroom", "timestamp": "2024-01-01T08:00:00", "light_level": 0.0}),
    ("luxmeter", {"room_id": "kitchen", "timestamp": "2024-01-01T08:01:00", "light_level": 445.5}),
    ("luxmeter", {"room_id": "bedroom", "timestamp": "2024-01-01T08:01:00", "light_level": 2.0}),
    ("smartthermo", {"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "temperature": 72.5}),
    ("smartthermo", {"timestamp": "2024-01-01T08:00:00", "room_id": "bedroom", "temperature": 68.0}),
    ("smartthermo", {"timestamp": "2024-01-01T08:01:00", "room_id": "kitchen", "temperature": 77.0}),
    ("smartthermo", {"timestamp": "2024-01-01T08:01:00", "room_id": "bedroom", "temperature": 68.5}),
]


def records(spark, items):
    rows = []
    for i, (topic, value) in enumerate(items):
        text = value if isinstance(value, (str, type(None))) else json.dumps(value)
        rows.append((i, topic, None if text is None else text.encode("utf-8"), None))
    return spark.createDataFrame(rows, RECORD_DDL)


def test_inner_merge_of_golden_feeds(spark):
    merged = align.merge_feeds(records(spark, GOLDEN), "inner")
    got = sorted((r.timestamp, r.room_id) for r in merged.collect())
    assert got == [("2024-01-01T08:00:00", "bedroom"), ("2024-01-01T08:00:00", "kitchen"), ("2024-01-01T08:01:00", "kitchen")]


def test_latest_complete_reading_per_ward(spark):
    out = {r.room_id: r for r in latest_ward_readings_celsius(records(spark, GOLDEN)).collect()}
    assert set(out) == {"CCU", "Pediatrics"}
    assert str(out["CCU"].ts) == "2024-01-01 08:00:00" and out["CCU"].temperature == pytest.approx(20.0)
    assert str(out["Pediatrics"].ts) == "2024-01-01 08:01:00" and out["Pediatrics"].temperature == pytest.approx(25.0)
    assert out["Pediatrics"].co2 == 825.0 and out["Pediatrics"].light_level == 445.5


def test_decoding_tolerates_malformed_values(spark):
    # Deliberately broken and odd message values, made up for this test.
    items = [
        ("carbonsense", '{"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "co2": "1.5", "extra": 1}'),
        ("carbonsense", '{"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "co2": NaN}'),
        ("carbonsense", '{"timestamp": "2024'),
        ("carbonsense", ""),
        ("smartthermo", '"timestamp,room_id,temperature\\n2024-01-01T08:00:00,kitchen,70.1\\n"'),
        ("moisturemate", '[{"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen"}]'),
        ("luxmeter", '{"room_id": "k\\u00fcche", "light_level": 3}'),
        ("luxmeter", None),
    ]
    out = {r.record_id: r for r in decode_records(records(spark, items)).collect()}
    assert len(out) == len(items)
    assert out[0].room_id == "kitchen" and out[0].co2 is None and out[0].timestamp == "2024-01-01T08:00:00"
    assert math.isnan(out[1].co2)
    for i in (2, 3, 4, 5, 7):
        assert all(out[i][c] is None for c in ("timestamp", "room_id", "humidity", "co2", "temperature"))
    assert out[6].room_id == "küche" and out[6].light_level == 3.0 and out[6].timestamp is None
    assert out[0].humidity is None and out[6].co2 is None


def test_storage_types_and_rejects(spark):
    df = spark.createDataFrame(
        [("2024-01-01T08:00:00", "a", 9999.999999), ("2024-01-01T08:00:00", "b", 9999.9999995),
         ("2024-01-01 08:00:00", "c", 10000.0), ("2024-01-01T08:00:00.5", "d", float("nan")), (None, "e", None),
         ("2024-01-01T08:00:00", "f", 1.0000005)],
        "timestamp string, room_id string, co2 double")
    out = {r.room_id: r for r in stored_form(df, measures=["co2"]).collect()}
    assert out["a"].reject_reason is None and str(out["a"].co2) == "9999.999999"
    assert out["a"].timestamp == "2024-01-01 08:00:00"
    for k in "bcd":
        assert out[k].reject_reason == "unstorable co2"
    assert out["c"].timestamp is None and out["d"].timestamp is None
    assert out["e"].reject_reason is None and out["e"].co2 is None
    assert str(out["f"].co2) == "1.000001"


def test_repeated_keys_multiply_or_deduplicate(spark):
    base = {"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen"}
    items = [("moisturemate", {**base, "humidity": 1.0, "humidity_ratio": 0.1})] * 2 + \
            [("carbonsense", {**base, "co2": 2.0})] * 2 + \
            [("luxmeter", {**base, "light_level": 3.0}), ("smartthermo", {**base, "temperature": 4.0})]
    recs = records(spark, items).withColumn("broker_ts", F.lit("2024-01-01 08:00:01").cast("timestamp_ntz"))
    assert align.merge_feeds(recs, "inner").count() == 4
    assert align.merge_feeds_deduplicated(recs, F.lit(True)).count() == 1


@pytest.mark.parametrize("how", ["inner", "full"])
def test_copies_of_a_record_are_never_gathered_in_one_row(spark, monkeypatch, how):
    monkeypatch.setattr(align, "RUN", 4)
    base = {"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen"}
    items = [("moisturemate", {**base, "humidity": 1.0, "humidity_ratio": 0.1})] * 5 + [("carbonsense", {**base, "co2": c}) for c in (2.0, 2.0, 3.0)] + \
            [("luxmeter", {**base, "light_level": None}), ("smartthermo", {**base, "temperature": 4.0})] + [("luxmeter", {**base, "room_id": "bedroom", "light_level": 7.0})] * 6
    merged = align.merge_feeds(records(spark, items), how)
    assert "collect_list" not in merged._jdf.queryExecution().toString()
    got = [(r.room_id, r.co2, r.light_level) for r in merged.collect()]
    expected = [("kitchen", 2.0, None)] * 10 + [("kitchen", 3.0, None)] * 5 + [("bedroom", None, 7.0)] * 6 * (how == "full")
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_fan_out_then_merge_restores_readings(spark):
    readings = spark.createDataFrame(
        [("2024-01-01T08:00:00", "kitchen", 1.5, 0.004, 800.0, 3.0, 70.0),
         ("2024-01-01T08:01:00", "h03-réa-118", None, 0.005, 810.0, None, 71.0)],
        "timestamp string, room_id string, humidity double, humidity_ratio double, co2 double, light_level double, temperature double")
    recs = feed_records(readings).select("topic", F.col("msg_value").cast("binary").alias("msg_value"))
    back = align.merge_feeds(recs, "inner")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, readings.collect()), key=str)


def test_first_defect_classification(spark):
    wards = spark.createDataFrame([("kitchen", "Pediatrics", None, None)], "room_id string, ward_name string, site string, floor int")
    items = [
        ("carbonsense", '{"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "co2": 5.0}'),
        ("carbonsense", '{"timestamp": "2024-01-01T08:00:00", "room_id": "garage", "co2": 5.0}'),
        ("carbonsense", '{"timestamp": "2024-01-01T08:00:00", "room_id": "kitchen", "co2": 10000}'),
        ("carbonsense", '{"timestamp": "2024-01-01 08:00:00", "room_id": "kitchen", "co2": 5.0}'),
        ("carbonsense", '{"probe": "ping"}'),
        ("carbonsense", "not json"),
    ]
    recs = records(spark, items).withColumn("topic_partition", F.lit(0)).withColumn("topic_offset", F.col("record_id")).withColumn("msg_key", F.lit(None).cast("binary"))
    got = {r.record_id: r.reason for r in classify_records(recs, wards).collect()}
    assert got == {0: "ok", 1: "unknown_room", 2: "bad_measure", 3: "bad_time", 4: "no_room", 5: "not_json"}


def test_non_finite_measures_are_written_as_bare_tokens(spark):
    from wardwatch.operators.fanout import feed_message
    from wardwatch.schemas import THERMO
    df = spark.createDataFrame([("2024-01-01T08:00:00", "kitchen", float("nan")), ("2024-01-01T08:00:00", "NaN", None)],
                               "timestamp string, room_id string, temperature double")
    texts = [r.v for r in df.select(feed_message(THERMO).alias("v")).collect()]
    first, second = (json.loads(t) for t in texts)
    assert math.isnan(first["temperature"]) and first["room_id"] == "kitchen"
    assert second == {"timestamp": "2024-01-01T08:00:00", "room_id": "NaN", "temperature": None}


@pytest.mark.parametrize("how,expected", [("inner", {"a"}), ("left", {"a", "b"}), ("right", {"a", "c"}), ("full", {"a", "b", "c"}),
                                          ("left_semi", {"a"}), ("left_anti", {"b"})])
def test_join_feeds_types(spark, how, expected):
    x = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    y = spark.createDataFrame([("a", 10), ("c", 30)], "k string, y int")
    out = align.join_feeds([x, y], ["k"], how)
    assert {r.k for r in out.collect()} == expected
    assert align.join_feeds([x], ["k"], how) is x


def test_repeats_are_counted_in_parts_of_bounded_size(spark, scratch):
    rows = [(1, "luxmeter", b"a", b"x"), (2, "luxmeter", b"a", b"x"), (3, "luxmeter", None, b"x"), (4, "luxmeter", None, b"x"),
            (5, "luxmeter", b"A", b"x"), (6, "luxmeter", b"a", None), (7, "smartthermo", b"a", b"x")]
    spark.createDataFrame(rows, "record_id bigint, topic string, msg_key binary, msg_value binary").coalesce(1).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    out = feed_message_duplicates(spark, scratch)
    assert sorted(map(tuple, out.collect())) == [("luxmeter", 6, 4, 2), ("smartthermo", 1, 1, 0)]
    # Files of any size are dealt out before a task holds their distinct messages.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RebalancePartitions") < plan.index("Relation")
