"""Fan-out of wide readings into per-sensor records and long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.schemas import FEEDS, FeedSpec

# Which feed carries each measure of a merged reading.
MEASURE_FEED = {
    "humidity": "moisturemate",
    "humidity_ratio": "moisturemate",
    "co2": "carbonsense",
    "light_level": "luxmeter",
    "temperature": "smartthermo",
}


def split_by_feed(df: DataFrame, value_type: str | None = None) -> DataFrame:
    """One long row per (reading, measure): timestamp, room_id, feed, measure, value."""
    cast = (lambda c: F.col(c).cast(value_type)) if value_type else F.col
    parts = [F.struct(F.lit(feed).alias("feed"), F.lit(m).alias("measure"), cast(m).alias("value")) for m, feed in MEASURE_FEED.items()]
    return df.select("timestamp", "room_id", F.inline(F.array(*parts)))


def feed_message(spec: FeedSpec) -> F.Column:
    """The JSON text of a feed message built from the same-named columns.

    Fields come in the feed's message order; nulls are written as JSON null.
    Spark's JSON writer quotes non-finite doubles ("NaN"); a device writes them
    as bare tokens (NaN), which JSON readers that accept them read back as
    numbers, so measure fields are rewritten to the bare form.
    """
    text = F.to_json(F.struct(*[F.col(n) for n, _ in spec.fields]), {"ignoreNullFields": "false"})
    for m in spec.measures:
        text = F.regexp_replace(text, f'"{m}":"(NaN|Infinity|-Infinity)"', f'"{m}":$1')
    return text


def feed_records(df: DataFrame, feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Four topic records per reading with a room: topic, UTF-8 key and JSON value."""
    rooms = df.where(F.col("room_id").isNotNull())
    parts = [F.struct(F.lit(s.topic).alias("topic"), feed_message(s).alias("msg_value")) for s in feeds]
    out = rooms.select(F.encode("room_id", "UTF-8").alias("msg_key"), F.inline(F.array(*parts)))
    return out.select("topic", "msg_key", "msg_value")
