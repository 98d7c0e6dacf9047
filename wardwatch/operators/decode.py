"""Decoding of topic records into flat feed rows, and conversion to storage types.

A record's value is UTF-8 JSON.  Decoding is tolerant: extra fields are
ignored; missing fields, quoted numbers and wrongly typed values give null;
``NaN`` stays NaN; a value that is not a JSON object (empty, truncated, an
array, a bare string such as a raw CSV document) gives null in every field
while the record itself is kept.  Everything is a built-in expression, so
decoding runs inside generated code with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_wire_time, format_stored_time
from wardwatch.functions.values import storage_overflow, to_storage_decimal
from wardwatch.schemas import FEEDS, MEASURE_TYPE, MEASURES, FeedSpec

#: Texts that are also the JSON form of a number, truth value, object or array.
NOT_SURELY_TEXT = r"^(?:[-+.0-9eE]*\z|[\[{]|true\z|false\z|[-+]?(?:NaN|INF|Infinity)\z)"

DECODED_COLUMNS = ("timestamp", "room_id") + MEASURES


def json_text(c: Column | str = "msg_value") -> Column:
    """The record value as text (its bytes read as UTF-8)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def json_values(text: Column, element: str) -> Column:
    """The values in ``text``, as an array of type ``element``; null for broken JSON.

    The text is parsed as the content of a JSON array, so anything after its
    first value is seen.  A text is one JSON object if it has one element that
    isn't null.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element}>", {"allowSingleQuotes": "false"})


def text_field(value: Column) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number_field(value: Column) -> Column:
    """A variant's number as double if it is a JSON number (or a bare NaN), else null."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object (NaN numbers allowed)."""
    return F.coalesce(F.transform(json_values(text, "map<string,string>"), lambda v: v.isNotNull()) == F.array(F.lit(True)), F.lit(False))


def is_json_object_after_decode(text: Column, decoded: list[Column]) -> Column:
    """:func:`is_json_object` for a value whose fields were already decoded.

    A value with any decoded field is an object, so the full object parse
    runs only for values whose decoded fields are all null (probes, empty
    objects, broken text), a small share of the records.
    """
    any_field = F.lit(False)
    for c in decoded:
        any_field = any_field | c.isNotNull()
    return F.when(any_field, F.lit(True)).otherwise(F.coalesce(is_json_object(text), F.lit(False)))


def _parsed_once(df: DataFrame, keep: list[str], text: Column, feeds: Iterable[FeedSpec]) -> DataFrame:
    # ``keep`` plus the fields of ``feeds`` as the struct column ``_json``, one
    # row per record.  The values come out of a generator (a one-element
    # explode), so later filters on the fields cannot be pushed below the parse
    # and rewritten into extra per-field parses: each value is parsed once.
    #
    # Parsing by type is fast, but takes a number for a text ("room_id": 5) and
    # a quoted "NaN" for a number.  Only a value that may have come about so is
    # read again as a variant, which tells the two apart.
    kinds = {name: kind for spec in feeds for name, kind in spec.fields}
    element = lambda kind_of: "struct<" + ", ".join(f"`{name}`: {kind_of(kind)}" for name, kind in kinds.items()) + ">"
    values = F.col("_values")
    one = F.when(F.size(values) == 1, values[0])
    variants = json_values(F.col("_text"), element(lambda kind: "variant"))[0]
    fields = []
    for name, kind in kinds.items():
        value = one[name]
        if kind == "string":
            doubtful, strict = value.rlike(NOT_SURELY_TEXT), text_field(variants[name])
        else:
            doubtful, strict = F.isnan(value) | (F.abs(value) == float("inf")), number_field(variants[name])
        fields.append(F.when(doubtful, strict).otherwise(value).alias(name))
    parsed = df.select(*keep, text.alias("_text"), F.explode(F.array(json_values(text, element(str)))).alias("_values"))
    return parsed.select(*keep, F.struct(*fields).alias("_json"))


def decode_records(df: DataFrame, value_col: str = "msg_value", topic_col: str = "topic", feeds: tuple[FeedSpec, ...] = FEEDS, keep: Iterable[str] = ("record_id", "topic")) -> DataFrame:
    """Decode every record with its own topic's fields, in one pass.

    The value is parsed once against the union of all feed fields; a column
    is then kept only for topics whose messages carry it.  Returns ``keep``
    plus timestamp, room_id and the five measures (double).  A value that is
    not one JSON object (truncated, an array, a bare string, empty) parses to
    nulls in every field, so no separate validity check is needed here.
    """
    keep = list(keep)
    parsed = _parsed_once(df, list(dict.fromkeys(keep + [topic_col])), json_text(value_col), feeds)
    topic = F.col(topic_col)
    out = []
    for name in DECODED_COLUMNS:
        owners = [s.topic for s in feeds if name in dict(s.fields)]
        out.append(F.when(topic.isin(owners), F.col(f"_json.{name}")).alias(name))
    return parsed.select(*keep, *out)


def decode_feed(df: DataFrame, spec: FeedSpec, value_col: str = "msg_value", topic_col: str = "topic", keep: Iterable[str] = ()) -> DataFrame:
    """The rows of one topic, decoded with that feed's fields only.

    The topic filter reaches the scan, so on a topic-partitioned archive only
    that topic's files are read.
    """
    keep = list(keep)
    sub = df.where(F.col(topic_col) == spec.topic)
    parsed = _parsed_once(sub, keep, json_text(value_col), [spec])
    return parsed.select(*keep, *[F.col(f"_json.{n}").alias(n) for n, _ in spec.fields])


def stored_form(df: DataFrame, measures: Iterable[str] = MEASURES, decimal_type: str = MEASURE_TYPE) -> DataFrame:
    """Convert decoded rows to storage types, marking the ones that cannot be stored.

    ``timestamp`` becomes the strictly parsed device time written as
    ``yyyy-MM-dd HH:mm:ss`` (null when it does not parse); each measure is
    rounded half-up to the storage decimal.  ``reject_reason`` is null for a
    storable row, else names the first measure that is NaN, infinite or too
    large for the store.
    """
    measures = list(measures)
    reason = F.lit(None).cast("string")
    for m in reversed(measures):
        reason = F.when(storage_overflow(m, decimal_type), F.lit(f"unstorable {m}")).otherwise(reason)
    cols = []
    for c in df.columns:
        if c == "timestamp":
            cols.append(format_stored_time(parse_wire_time("timestamp")).alias("timestamp"))
        elif c in measures:
            cols.append(to_storage_decimal(c, decimal_type).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, reason.alias("reject_reason"))

