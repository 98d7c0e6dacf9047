"""Latest reading, last N, history documents and tick retention."""

from wardwatch.operators import recency

DDL = "timestamp string, room_id string, humidity double, humidity_ratio double, co2 double, light_level double, temperature double"


def frame(spark, rows):
    return recency.with_reading_time(spark.createDataFrame(rows, DDL))


def minute(i):
    return f"2024-01-01 {8 + i // 60:02d}:{i % 60:02d}:00"


def test_latest_breaks_ties_and_ranks_null_times_last(spark):
    rows = [
        (minute(5), "a", 2.0, 1.0, 1.0, 1.0, 1.0), (minute(5), "a", 1.0, 1.0, 1.0, 1.0, 1.0), (None, "a", 0.0, 0.0, 0.0, 0.0, 0.0),
        ("garbage", "b", 1.0, 1.0, 1.0, 1.0, 1.0), (None, "b", 0.5, None, None, None, None),
        (minute(1), None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    got = {r.room_id: (r.timestamp, r.humidity) for r in recency.latest_per_room(frame(spark, rows)).collect()}
    assert got == {"a": (minute(5), 1.0), "b": (None, 0.5)}


def test_last_n_and_history(spark):
    rows = [(minute(i), room, float(i), 0.0, 0.0, float(i), 0.0) for room, n in (("three", 3), ("fifteen", 15), ("twenty", 20)) for i in range(n)]
    df = frame(spark, rows)
    counts = {r.room_id: r["count"] for r in recency.last_n_per_room(df, 15).groupBy("room_id").count().collect()}
    assert counts == {"three": 3, "fifteen": 15, "twenty": 15}
    docs = {r.room_id: r.measurements for r in recency.history_documents(df).collect()}
    assert [m.light_level for m in docs["twenty"]] == [float(i) for i in range(5, 20)]
    assert docs["three"][-1].timestamp == minute(2)


def test_retention_keeps_newest_ticks_across_rooms(spark):
    rows = [(minute(i), "busy", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(20, 40)] + [(minute(0), "quiet", 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = frame(spark, rows)
    kept = recency.retain_recent_ticks(df, 15)
    assert kept.count() == 15 and kept.where("room_id = 'quiet'").count() == 0
    assert recency.evicted_ticks(df, 15).count() == 6
    assert recency.last_n_per_room(df, 15).where("room_id = 'quiet'").count() == 1


def test_history_ends_with_the_latest_reading(spark):
    rows = [(minute(i % 7), room, float(i), 0.0, 0.0, float(i * 3 % 11), 0.0) for room in ("a", "b") for i in range(30)]
    rows += [(None, "a", 0.0, 0.0, 0.0, 99.0, 0.0), ("2024-01-01T08:00:00", "b", 0.0, 0.0, 0.0, 98.0, 0.0)]
    df = frame(spark, rows)
    last = {r.room_id: (r.measurements[-1].timestamp, r.measurements[-1].light_level) for r in recency.history_documents(df).collect()}
    latest = {r.room_id: (r.timestamp, r.light_level) for r in recency.latest_per_room(df).collect()}
    assert last == latest
