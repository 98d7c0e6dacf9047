"""Scalar expressions against plain-Python definitions, over many generated values."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from wardwatch.functions.times import minute_tick, parse_stored_time, parse_wire_time
from wardwatch.functions.values import storage_overflow, to_storage_decimal

WIRE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")


def python_wire_time(text):
    if text is None or not WIRE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def time_texts(n, seed=7):
    rng = random.Random(seed)
    out = [None, "", "2024-02-29T12:00:00", "2023-02-29T12:00:00", "2024-12-31T23:59:59", "2024-13-01T00:00:00",
           "2024-01-01T24:00:00", "2024-01-01 08:00:00", "2024-01-01T08:00:00Z", "2024-01-01T08:00:00.5", " 2024-01-01T08:00:00"]
    for _ in range(n):
        y, mo, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"
        mutation = rng.random()
        if mutation < 0.1:
            text = text.replace("T", " ")
        elif mutation < 0.15:
            text = text + rng.choice(["Z", ".5", " ", "+01:00"])
        elif mutation < 0.2:
            text = text[: rng.randint(0, len(text))]
        out.append(text)
    return out


def test_strict_time_parsing_matches_python(spark):
    texts = time_texts(600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_wire_time("t").alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_wire_time(t), t
    stored = spark.createDataFrame([("2024-01-01 08:00:00",), ("2024-01-01T08:00:00",)], "t string")
    assert [r.p is not None for r in stored.select(parse_stored_time("t").alias("p")).collect()] == [True, False]


def test_minute_ticks_never_exceed_their_time(spark):
    texts = [t for t in time_texts(300, seed=11) if python_wire_time(t)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", minute_tick(parse_wire_time("t")).alias("tick")).collect():
        assert r.tick.endswith(":00") and r.tick <= r.t and r.tick[:16] == r.t[:16]


def python_storage(x):
    if x != x or x in (float("inf"), float("-inf")):
        return None
    q = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= 10000 else q


def test_storage_rounding_matches_python(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, 1.0000005, -1.0000005, 9999.999999, 9999.9999995, -9999.9999995, 10000.0, 0.0000005,
              float("nan"), float("inf"), 0.004348792833973637, 1e-7, 123.4565]
    values += [round(rng.uniform(-12000, 12000), rng.randint(0, 9)) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = df.select("i", to_storage_decimal("v").alias("d"), storage_overflow("v").alias("bad")).collect()
    for r in rows:
        want = python_storage(values[r.i])
        assert r.d == want, (values[r.i], r.d, want)
        assert r.bad == (want is None)
