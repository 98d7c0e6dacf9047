"""Gap filling, switching commands and recovered light readings against plain Python."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from wardwatch.functions.times import parse_wire_time, wire_to_stored_text
from wardwatch.operators.documents import skipped_measurements
from wardwatch.operators.gaps import carried_forward, sound_values
from wardwatch.operators.switching import switch_commands
from wardwatch.schemas import FEEDS, MEASURES

START = datetime(2024, 9, 1, 23, 30)


def test_missing_measures_are_carried_forward(spark):
    rng = random.Random(5)
    rows, sound, times = [], {}, set()
    for i in range(600):
        spec, room, at = rng.choice(FEEDS), rng.choice(["kitchen", "Kitchen"]), START + timedelta(seconds=rng.choice([60, 60, 7]) * rng.randrange(120))
        values = {m: rng.choice([None, float("nan"), 10000.0, 9999.9999996, rng.randrange(100) / 8]) for m in spec.measures}
        arrived = START + timedelta(seconds=rng.randrange(5))
        body = json.dumps({"timestamp": at.isoformat(), "room_id": room, **values})
        rows.append((i, spec.topic, body.encode(), arrived))
        times.add((room, at))
        for m, v in values.items():
            if v is not None and v < 9999:
                sound.setdefault((room, m, at), []).append((arrived, i, v))
    records = spark.createDataFrame(rows, "record_id bigint, topic string, msg_value binary, broker_ts timestamp_ntz")
    got = {(r["room_id"], r["timestamp"]): tuple(r)[2:] for r in carried_forward(sound_values(records)).collect()}
    value = lambda room, m, at: Decimal(str(min(sound[room, m, at])[2])) if (room, m, at) in sound else None
    want = {}
    for room, at in times:
        carried = [next((v for s in range(901) if (v := value(room, m, at - timedelta(seconds=s))) is not None), None) for m in MEASURES]
        want[room, str(at)] = (*carried, sum(value(room, m, at) is not None for m in MEASURES))
    assert got == want


def test_commands_alternate_across_days(spark):
    rng = random.Random(3)
    rows = sorted({(f"r{rng.randrange(3)}", str(START + timedelta(hours=7 * rng.randrange(60)))) for _ in range(120)})
    scored = [(room, at, int(rng.random() < 0.2)) for room, at in rows]
    want = []
    for room in sorted({r for r, _, _ in scored}):
        own = [(at, c) for r, at, c in scored if r == room]
        kept = [x for i, x in enumerate(own) if i == 0 or own[i - 1][1] != x[1]]
        want += [(room, at, "on" if c else "off", kept[i + 1][0] if i + 1 < len(kept) else None) for i, (at, c) in enumerate(kept)]
    got = switch_commands(spark.createDataFrame(scored, "room_id string, timestamp string, prediction int")).collect()
    assert sorted(map(tuple, got)) == want


def test_only_skipped_light_readings_are_recovered(spark):
    at = "2024-09-01T08:00:0{}".format
    history = [(at(0), 1.0), (at(1), 2.0), (at(1), 3.0), ("2024-09-01 08:00:02", 4.0), (at(3), float("nan")), (at(4), None), (at(5), 5.0)]
    responses = [(1, START, "a", history), (2, START, "a", [(at(0), 9.0)]), (3, START, None, history), (4, START, "A", [(at(5), 6.0)]), (5, START, "a", None)]
    polled = spark.createDataFrame(responses, "response_id bigint, polled_at timestamp_ntz, room_id string, measurements array<struct<timestamp:string,light_level:double>>")
    known = spark.createDataFrame([("a", at(5), None), (None, at(0), 1.0)], "room_id string, timestamp string, light_level double")
    got = skipped_measurements(polled, known)
    assert sorted(map(tuple, got.collect())) == [("A", at(5), 6.0), ("a", at(0), 9.0), ("a", at(1), 3.0)]
    assert skipped_measurements(polled, known.union(got.select("room_id", "timestamp", "light_level"))).count() == 0


def test_reading_times_are_the_same_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks there skip this half hour.
        row = spark.createDataFrame([("2024-03-10T02:30:00",)], "t string").select(parse_wire_time("t").alias("parsed"), wire_to_stored_text("t").alias("stored")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["parsed"] == datetime(2024, 3, 10, 2, 30) and row["stored"] == "2024-03-10 02:30:00"
