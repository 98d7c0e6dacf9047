"""Record validation: first-defect classification and room allowlisting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_wire_time
from wardwatch.operators.decode import DECODED_COLUMNS, decode_records, is_json_object_after_decode, json_text
from wardwatch.operators.wards import with_registration
from wardwatch.schemas import FEEDS

# Defect names, in the order they are checked; the first that applies wins.
REASONS = ("not_json", "no_room", "bad_time", "bad_measure", "unknown_room", "ok")
MEASURE_LIMIT = 10000.0


def _bad_measure(topic: Column) -> Column:
    # A measure of the record's own topic that is missing, null, not a JSON
    # number (decoded as null), NaN, or of magnitude MEASURE_LIMIT or more.
    cond = F.lit(False)
    for spec in FEEDS:
        bad = F.lit(False)
        for m in spec.measures:
            v = F.col(m)
            bad = bad | v.isNull() | F.isnan(v) | (F.abs(v) >= MEASURE_LIMIT)
        cond = cond | ((topic == spec.topic) & bad)
    return cond


def classify_records(messages: DataFrame, wards: DataFrame) -> DataFrame:
    """Each record with ``reason``: its first defect, or ``ok``.

    A value that is not valid UTF-8 or not one JSON object is ``not_json``.
    """
    text = json_text("msg_value")
    decoded = decode_records(messages, keep=("record_id", "topic", "topic_partition", "topic_offset", "msg_key", "msg_value", "broker_ts"))
    fields = [F.col(c) for c in DECODED_COLUMNS]
    decoded = decoded.withColumn("_obj", F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_json_object_after_decode(text, fields))
    checked = with_registration(decoded, wards, out_col="_known")
    reason = (F.when(~F.col("_obj"), "not_json")
              .when(F.col("room_id").isNull(), "no_room")
              .when(parse_wire_time("timestamp").isNull(), "bad_time")
              .when(_bad_measure(F.col("topic")), "bad_measure")
              .when(~F.col("_known"), "unknown_room")
              .otherwise("ok"))
    return checked.withColumn("reason", reason).drop("_obj", "_known")


def allowlist_check(decoded: DataFrame, wards: DataFrame) -> DataFrame:
    """Records with a room: ``allowed`` when it equals a registry room exactly,
    otherwise ``error`` = ``Room <id> not exists!``."""
    rooms = decoded.where(F.col("room_id").isNotNull())
    checked = with_registration(rooms, wards)
    error = F.when(~F.col("allowed"), F.format_string("Room %s not exists!", F.col("room_id")))
    return checked.withColumn("error", error)
