"""Operators on landed documents: light-meter histories, CSV snapshots, pushes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_wire_time
from wardwatch.operators.decode import is_json_object, json_values, text_field

# Characters stripped from both ends of a snapshot body and of each of its lines.
WHITESPACE = " \t\r\n\f\v"
# A decimal number, with or without blanks around it, or NaN.
NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def last_measurement(responses: DataFrame) -> DataFrame:
    """Each non-error response flattened to its positionally last measurement.

    The last element by position wins even when an earlier one carries a later
    time; error responses and null or empty arrays give no row.
    """
    ok = responses.where(F.col("room_id").isNotNull() & (F.size("measurements") > 0))
    last = F.element_at("measurements", -1)
    return ok.select("response_id", "room_id", last["timestamp"].alias("timestamp"), last["light_level"].alias("light_level"))


def measurement_rows(responses: DataFrame) -> DataFrame:
    """Every element of every response's measurements, with its 1-based position."""
    rows = responses.select("response_id", "room_id", F.posexplode("measurements").alias("_pos", "_m"))
    return rows.select("response_id", (F.col("_pos") + 1).cast("int").alias("pos"), "room_id",
                       F.col("_m.timestamp").alias("timestamp"), F.col("_m.light_level").alias("light_level"))


def skipped_measurements(responses: DataFrame, records: DataFrame) -> DataFrame:
    """(room_id, timestamp, light_level) of polled histories that ``records`` lack.

    ``records`` are decoded luxmeter records; room and time texts are compared
    exactly.  Of several values for one time, the last polled counts.  Values
    that aren't finite and times that don't parse are left out.
    """
    rows = responses.where(F.col("room_id").isNotNull()).select("room_id", "polled_at", "response_id", F.posexplode("measurements").alias("pos", "m"))
    usable = parse_wire_time(F.col("m.timestamp")).isNotNull() & (F.abs(F.col("m.light_level")) < float("inf"))
    newest = F.max(F.struct("polled_at", "response_id", "pos", F.col("m.light_level").alias("light_level")))["light_level"]
    found = rows.where(usable).groupBy("room_id", F.col("m.timestamp").alias("timestamp")).agg(newest.alias("light_level"))
    return found.join(records.select("room_id", "timestamp"), ["room_id", "timestamp"], "left_anti")


def csv_objects(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Objects whose key ends with ``suffix`` exactly (case-sensitive)."""
    return listing.where(F.col("object_key").endswith(suffix))


def _cell(header: Column, cells: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def csv_document_rows(docs: DataFrame, columns: Sequence[str] = ("timestamp", "room_id", "temperature"), body_col: str = "body", keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """Parse headed CSV documents into rows, pairing cells with header names.

    The body is stripped of white space at both ends and split on line feeds;
    each line is stripped too (so CRLF files parse like LF files).  The first
    line is the header; cells split on commas and pair with header names by
    position, so reordered headers still work.  Extra cells are ignored and
    missing ones give null; quotes are kept as text.  ``line_no`` counts data
    lines from 1.  Header-only and empty documents give no rows.  All cells
    stay text; cast them as needed.
    """
    lines = F.transform(F.split(F.trim(F.col(body_col), F.lit(WHITESPACE)), "\n"), lambda s: F.trim(s, F.lit(WHITESPACE)))
    split = docs.select(*keep, F.split(F.element_at(lines, 1), ",").alias("_header"), F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("_lines"))
    rows = split.select(*keep, "_header", F.posexplode("_lines").alias("_i", "_line"))
    cells = F.split(F.col("_line"), ",")
    return rows.select(*keep, (F.col("_i") + 1).cast("int").alias("line_no"), *[_cell(F.col("_header"), cells, c).alias(c) for c in columns])


def thermo_rows(docs: DataFrame, keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """Temperature snapshot rows: timestamp and room_id text, temperature double.

    Non-numeric temperatures give null; ``NaN`` gives NaN.  Suffixes and
    hexadecimal forms that a cast would take aren't numbers.
    """
    rows = csv_document_rows(docs, keep=keep)
    return rows.withColumn("temperature", F.when(F.col("temperature").rlike(NUMBER), F.col("temperature").try_cast("double")))


def json_string(c: Column | str) -> Column:
    """A text encoded as one JSON string literal (quotes and escapes added)."""
    c = F.col(c) if isinstance(c, str) else c
    wrapped = F.to_json(F.array(c))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def route_payloads(payloads: DataFrame, body_col: str = "body", topic_col: str = "feed") -> DataFrame:
    """Pushed payloads with their routing: topic, UTF-8 room key, or a reject reason.

    A body routes when it is one JSON object whose top-level ``room_id`` is a
    non-null string; its value is forwarded byte for byte.  Only bodies
    without a room are parsed a second time, to name the reason.
    """
    body = F.col(body_col)
    room = text_field(F.get(json_values(body, "struct<room_id: variant>"), F.lit(0))["room_id"])
    room = F.when(F.size(json_values(body, "struct<room_id: variant>")) == 1, room)
    reason = (F.when(room.isNotNull(), F.lit(None).cast("string"))
              .when(~F.coalesce(is_json_object(body), F.lit(False)), "not a JSON object")
              .otherwise("no room_id"))
    return payloads.select(
        "*",
        F.col(topic_col).alias("topic"),
        F.encode(room, "UTF-8").alias("msg_key"),
        F.encode(body, "UTF-8").alias("msg_value"),
        reason.alias("reject_reason"),
    )
