"""Jobs that repair or fill in what sensors and outages left out."""

import os
import unicodedata
from collections import Counter

from wardwatch.operators.wards import WHITE_SPACE, misnamed_rooms
from wardwatch.plans import feeds, occupancy
from wardwatch.schemas import FEATURES, READING_COLUMNS
from wardwatch.session import checkpoint_root

COMPLETE = "humidity IS NOT NULL AND humidity_ratio IS NOT NULL AND co2 IS NOT NULL AND light_level IS NOT NULL AND temperature IS NOT NULL"


def table(spark, data_root, name, folder="odd"):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def test_backfill_finds_what_the_store_lacks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    missing = feeds.store_gap_backfill(spark, folder, "backfill_case")
    merged = {r[:2]: r for r in feeds.dedup_feed_join(spark, folder).collect()}
    stored = {r[:] for r in table(spark, data_root, "room_readings").select("timestamp", "room_id").collect()}
    assert Counter(missing.collect()) == Counter(r for key, r in merged.items() if key not in stored)
    assert spark.table("backfill_case").count() == missing.count() > 0


def test_nothing_is_missing_once_the_backfill_is_stored(spark, data_root, scratch):
    missing = feeds.store_gap_backfill(spark, os.path.join(data_root, "odd"), "backfill_again")
    table(spark, data_root, "room_readings").select(*READING_COLUMNS).unionByName(missing).write.parquet(f"{scratch}/room_readings.parquet")
    os.symlink(os.path.join(data_root, "odd", "feed_messages.parquet"), f"{scratch}/feed_messages.parquet")
    assert feeds.store_gap_backfill(spark, scratch, "backfill_again").count() == 0


def test_misnamed_rooms_are_told_apart_from_unknown_and_shared_ones(spark):
    wards = spark.createDataFrame([("h1-réa-1", "x"), ("h1-icu-2", "x"), ("Lab", "x"), ("lab", "x"), ("ok", None)], "room_id string, plain string")
    names = [unicodedata.normalize("NFD", "H1-RÉA-1"), " \u3000h1-ICU-2\n", "LAB", "lab", "ok", "garage", None, "", "ok\x1f"]
    got = {r[0]: r[1] for r in misnamed_rooms(spark.createDataFrame([(n,) for n in names], "room_id string"), wards).collect()}
    assert got == {names[0]: "h1-réa-1", names[1]: "h1-icu-2"}
    assert all(c.isspace() for c in WHITE_SPACE)


def test_repaired_records_are_allowed_and_otherwise_unchanged(spark, data_root):
    folder = os.path.join(data_root, "odd")
    repaired = feeds.misnamed_room_repair(spark, folder)
    rows = repaired.collect()
    registered = {r[0] for r in table(spark, data_root, "wards").select("room_id").collect()}
    allowed = {r["record_id"]: r["allowed"] for r in feeds.room_allowlist_check(spark, folder).collect()}
    assert rows and all(r["registered_id"] in registered and not allowed[r["record_id"]] for r in rows)
    runs = os.path.join(checkpoint_root(spark), "runs")
    newest = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("misnamed_room_repair")), key=os.path.getmtime)
    published = spark.read.parquet(os.path.join(newest, "topics"))
    keep = ("topic", "msg_key")
    again = feeds.decode_records(published, keep=keep).selectExpr("topic", "CAST(msg_key AS string) AS msg_key", "timestamp", "room_id", "CAST(struct(humidity, co2, light_level, temperature) AS string)")
    before = feeds.decode_records(table(spark, data_root, "feed_messages")).join(repaired.select("record_id", "registered_id"), "record_id")
    before = before.selectExpr("topic", "registered_id AS msg_key", "timestamp", "registered_id AS room_id", "CAST(struct(humidity, co2, light_level, temperature) AS string)")
    assert Counter(again.collect()) == Counter(before.collect())


def test_outage_predictions_need_no_complete_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = occupancy.sensor_outage_predictions(spark, folder)
    readings = table(spark, data_root, "room_readings", "sf0.01")
    any_measure = "coalesce(humidity, humidity_ratio, co2, light_level, temperature) IS NOT NULL"
    wanted = readings.where(f"NOT ({COMPLETE}) AND {any_measure}").select(*READING_COLUMNS)
    got = rows.collect()
    assert Counter(r[:-1] for r in got) == Counter(r[:] for r in wanted.collect())
    assert {r["prediction"] for r in got} <= {0, 1}
    runs = os.path.join(checkpoint_root(spark), "runs")
    newest = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("sensor_outage_predictions")), key=os.path.getmtime)
    scores = {r["hidden_feature"]: r["f1"] for r in spark.read.parquet(os.path.join(newest, "scores")).collect()}
    assert set(scores) == set(FEATURES) and min(scores.values()) >= 0.65, scores


def test_occupancy_profile_counts_each_room_minute_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = occupancy.ward_occupancy_profile(spark, folder).collect()
    readings = table(spark, data_root, "room_readings").where(f"room_id IS NOT NULL AND {COMPLETE}").where(r"timestamp RLIKE '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$'")
    assert sum(r["room_minutes"] for r in rows) == readings.selectExpr("room_id", "substring(timestamp, 1, 16)").distinct().count()
    assert len({r[:3] for r in rows}) == len(rows) and all(r["occupied_share"] == r["occupied_minutes"] / r["room_minutes"] for r in rows)
    assert {r["weekday"] for r in rows} == set(range(1, 8)) and {r["hour"] for r in rows} <= set(range(24))
