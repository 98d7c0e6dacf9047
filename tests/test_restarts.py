"""Streaming jobs on table folders: any path form, restarts, and tables without rows."""

import os
from datetime import datetime

import pytest
from wardwatch.operators.decode import decode_records
from wardwatch.operators.documents import route_payloads, thermo_rows
from wardwatch.plans.readings import readings_to_feed_records
from wardwatch.sinks.tables import publish_version


# Made up for the test: bodies that a lenient parser would accept.
ODD_BODIES = ['{"room_id": 5}', '{"room_id": true}', '{"room_id": {"a": 1}}', '{"room_id": "a"} x', "{'room_id': 'a'}", '{"room_id": "a"}, {"room_id": "b"}', '[{"room_id": "a"}]', "", None]


def test_only_objects_with_a_text_room_are_routed(spark):
    rows = [(i, "carbonsense", b) for i, b in enumerate([*ODD_BODIES, '{"room_id": "", "co2": 1}'])]
    got = {r["payload_id"]: r["reject_reason"] for r in route_payloads(spark.createDataFrame(rows, "payload_id bigint, feed string, body string")).collect()}
    assert [got[i] for i in range(3)] == ["no room_id"] * 3
    assert [got[i] for i in range(3, 9)] == ["not a JSON object"] * 6 and got[9] is None


def test_measures_are_json_numbers(spark):
    values = ['"NaN"', "NaN", '"7"', "true", "7", "7.25", "1e3", "null", '{"a": 1}']
    rows = [(i, "carbonsense", f'{{"room_id": "a", "co2": {v}}}'.encode()) for i, v in enumerate(values)]
    got = {r["record_id"]: r["co2"] for r in decode_records(spark.createDataFrame(rows, "record_id bigint, topic string, msg_value binary")).collect()}
    assert got[1] != got[1] and [got[i] for i in (0, 2, 3, 4, 5, 6, 7, 8)] == [None, None, None, 7.0, 7.25, 1000.0, None, None]


def test_temperatures_are_plain_numbers(spark):
    cells = ["72.5F", "0x1p3", "72.5", " -3 ", "1e2", "err", "", "5d"]
    body = "\n".join(["timestamp,room_id,temperature", *(f"t,{i},{c}" for i, c in enumerate(cells))])
    got = {r["room_id"]: r["temperature"] for r in thermo_rows(spark.createDataFrame([("k", body)], "object_key string, body string")).collect()}
    assert [got[str(i)] for i in range(8)] == [None, None, 72.5, -3.0, 100.0, None, None, None]


def test_a_published_table_switches_only_after_a_whole_write(spark, scratch):
    publish_version(spark.range(3), scratch, "published_case")
    assert spark.table("published_case").count() == 3
    with pytest.raises(Exception):
        publish_version(spark.range(5).selectExpr("CAST(raise_error('stop') AS bigint) AS id"), scratch, "published_case")
    assert spark.table("published_case").count() == 3
    publish_version(spark.range(5), scratch, "published_case")
    assert spark.table("published_case").count() == 5
