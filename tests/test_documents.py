"""Landed documents: CSV snapshots, light histories and pushed payloads."""

import json

from pyspark.sql import functions as F

from wardwatch.operators.documents import csv_objects, json_string, last_measurement, measurement_rows, route_payloads, thermo_rows

PLAIN = "timestamp,room_id,temperature\n2024-01-01T08:00:00,kitchen,72.5\n2024-01-01T08:00:00,bedroom,68.0\n"


def rows_of(spark, bodies):
    docs = spark.createDataFrame([(f"k{i}.csv", b) for i, b in enumerate(bodies)], "object_key string, body string")
    return thermo_rows(docs)


def test_snapshot_variants_parse_alike(spark):
    variants = [
        PLAIN,
        PLAIN.replace("\n", "\r\n"),
        PLAIN.rstrip("\n"),
        "temperature,room_id,timestamp\n72.5,kitchen,2024-01-01T08:00:00\n68.0,bedroom,2024-01-01T08:00:00\n",
        "timestamp,room_id,temperature\n2024-01-01T08:00:00,kitchen,72.5,x\n2024-01-01T08:00:00,bedroom,68.0\n",
    ]
    out = rows_of(spark, variants).collect()
    by_doc = {}
    for r in out:
        by_doc.setdefault(r.object_key, []).append((r.line_no, r.timestamp, r.room_id, r.temperature))
    expected = [(1, "2024-01-01T08:00:00", "kitchen", 72.5), (2, "2024-01-01T08:00:00", "bedroom", 68.0)]
    assert len(by_doc) == len(variants)
    for doc in by_doc.values():
        assert sorted(doc) == expected


def test_snapshot_edge_bodies(spark):
    out = rows_of(spark, ["timestamp,room_id,temperature\n", "", "timestamp,room_id,temperature\n2024-01-01T08:00:00,\"kitchen\",err\n2024-01-01T08:00:00,bedroom\n"]).collect()
    assert [(r.object_key, r.room_id, r.temperature) for r in sorted(out, key=lambda r: r.line_no)] == [("k2.csv", '"kitchen"', None), ("k2.csv", "bedroom", None)]


def test_nan_temperature_is_nan(spark):
    out = rows_of(spark, ["timestamp,room_id,temperature\n2024-01-01T08:00:00,kitchen,NaN\n"]).collect()
    assert out[0].temperature != out[0].temperature


def test_csv_suffix_is_exact(spark):
    listing = spark.createDataFrame([(k,) for k in ["a.csv", "b.CSV", "c.txt", "d.csv.part"]], "object_key string")
    assert [r.object_key for r in csv_objects(listing).collect()] == ["a.csv"]


def test_last_measurement_is_positional(spark):
    ddl = "response_id bigint, room_id string, measurements array<struct<timestamp:string,light_level:double>>, error string"
    df = spark.createDataFrame([
        (1, "kitchen", [("2024-01-01T08:01:00", 2.0), ("2024-01-01T08:00:00", 1.0)], None),
        (2, None, None, "Room garage not exists!"),
        (3, "bedroom", [], None),
        (4, "bedroom", [("2024-01-01T08:00:00", None)], None),
    ], ddl)
    got = {r.response_id: (r.timestamp, r.light_level) for r in last_measurement(df).collect()}
    assert got == {1: ("2024-01-01T08:00:00", 1.0), 4: ("2024-01-01T08:00:00", None)}
    assert measurement_rows(df).count() == 3


def test_json_string_round_trip(spark):
    texts = [PLAIN, PLAIN.replace("\n", "\r\n"), "", 'quote " and \\ backslash', "h03-réa-118"]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    assert [json.loads(r.v) for r in df.select(json_string("body").alias("v")).collect()] == texts


def test_push_routing(spark):
    # Pushed bodies, made up for this test.
    bodies = ['{"timestamp": "t", "room_id": " Kitchen ", "co2": 1}', '{"room_id": null}', '[{"room_id": "a"}]',
              '{"test_key": "test_value"}', '{"room_id": "', '{"room_id": ""}']
    df = spark.createDataFrame([(i, "carbonsense", b) for i, b in enumerate(bodies)], "payload_id bigint, feed string, body string")
    out = {r.payload_id: r for r in route_payloads(df).collect()}
    assert out[0].reject_reason is None and out[0].msg_key == b" Kitchen " and out[0].msg_value == bodies[0].encode()
    assert out[5].reject_reason is None and out[5].msg_key == b""
    assert all(out[i].reject_reason for i in (1, 2, 3, 4))


def test_file_readers(spark, scratch):
    import os

    from wardwatch.sources.documents import list_objects, read_light_documents, read_snapshot_texts

    docs = os.path.join(scratch, "light")
    os.makedirs(docs)
    with open(os.path.join(docs, "polls.json"), "w") as fh:
        fh.write('{"room_id":"kitchen","measurements":[{"timestamp":"2024-01-01T08:00:00","light_level":430.0}]}\n')
        fh.write('{"error":"Room garage not exists!"}\n')
    light = read_light_documents(spark, docs).collect()
    assert light[0].measurements[0].light_level == 430.0 and light[1].error == "Room garage not exists!"
    bucket = os.path.join(scratch, "bucket", "h00")
    os.makedirs(bucket)
    for name, body in (("2024-01-01T08-00-00.csv", PLAIN), ("2024-01-01T08-01-00.CSV", PLAIN), ("notes.txt", "x")):
        with open(os.path.join(bucket, name), "w") as fh:
            fh.write(body)
    listed = list_objects(spark, os.path.join(scratch, "bucket"), "*.csv").collect()
    assert [os.path.basename(r.object_key) for r in listed] == ["2024-01-01T08-00-00.csv"]
    assert listed[0].size_bytes == len(PLAIN)
    texts = read_snapshot_texts(spark, [r.object_key for r in listed]).collect()
    assert texts[0].body == PLAIN
