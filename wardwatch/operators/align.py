"""Alignment of the four sensor feeds into merged readings.

Every feed is keyed by the exact reading-time text and room id.  The joins
share that key, so Spark shuffles each feed once on it and the later joins of
the chain need no further exchange; adaptive execution splits a skewed key's
partition if one appears.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.decode import decode_feed
from wardwatch.schemas import FEEDS, JOIN_KEYS, MEASURES, FeedSpec

#: Repeats of a row that are made at once.
RUN = 4096


def keyed_feeds(messages: DataFrame, feeds: Sequence[FeedSpec] = FEEDS, extra: Sequence[str] = ()) -> list[DataFrame]:
    """Each feed decoded, keyed, with null keys dropped (they never join)."""
    out = []
    for spec in feeds:
        df = decode_feed(messages, spec, keep=extra)
        out.append(df.where(F.col("timestamp").isNotNull() & F.col("room_id").isNotNull())
                     .select(*extra, *JOIN_KEYS, *spec.measures))
    return out


def join_feeds(feeds: Sequence[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """All ``feeds`` joined on shared key names, in their order."""
    return reduce(lambda merged, feed: merged.join(feed, list(on), how), feeds)


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row of ``df`` as often as ``times`` says, in runs, so that no array holds all repeats."""
    runs = df.withColumn("_times", times).withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / RUN))))
    left = F.least(F.lit(RUN), F.col("_times") - F.col("_run") * RUN)
    return runs.withColumn("_repeat", F.explode(F.sequence(F.lit(1), left))).select(*df.columns)


def join_copies(keyed: Sequence[DataFrame], feeds: Sequence[FeedSpec] = FEEDS, how: str = "inner", earlier: Column | None = None) -> DataFrame:
    """Keyed feeds joined in full, equal copies of a record counted and joined as one row.

    With ``earlier``, which marks the records that were joined before, only
    the combinations that hold another record as well are returned.
    """
    counted, copies, before = [], F.lit(1), F.lit(1)
    for feed, spec in zip(keyed, feeds):
        counts = [F.count("*").alias(f"_{spec.topic}")]
        copies = copies * F.coalesce(f"_{spec.topic}", F.lit(1))
        if earlier is not None:
            counts.append(F.count_if(earlier).alias(f"_{spec.topic}_before"))
            before = before * F.col(f"_{spec.topic}_before")
        counted.append(feed.repartition(*JOIN_KEYS).groupBy(*JOIN_KEYS, *spec.measures).agg(*counts))
    joined = join_feeds(counted, JOIN_KEYS, how)
    if earlier is not None:
        copies = copies - before
        joined = joined.where(copies > 0)
    return repeat_rows(joined, copies).select(*JOIN_KEYS, *MEASURES)


def merge_feeds(messages: DataFrame, how: str = "inner", feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """The feeds side by side per (timestamp text, room_id): ``how`` is inner or full.

    Repeated keys multiply, as in an equi-join; null keys are left out.  In
    batch data, each feed is shuffled once by key, where equal copies of a
    record are counted and joined as one row, so a sensor that repeats itself
    takes no more memory.
    A stream of records is merged by stream joins (inner only).
    Output: timestamp, room_id and the five measures (double).
    """
    keyed = keyed_feeds(messages, feeds)
    if messages.isStreaming:
        return join_feeds(keyed, JOIN_KEYS).select(*JOIN_KEYS, *MEASURES)
    return join_copies(keyed, feeds, how)


def first_arrival_per_key(feed: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per key: the record with the earliest broker time, then smallest id.

    An aggregation, so each map task keeps one row per key before the shuffle
    and resent copies never pile up in one task.
    """
    best = F.min(F.struct("broker_ts", "record_id", *measures)).alias("_first")
    return feed.groupBy(*JOIN_KEYS).agg(best).select(*JOIN_KEYS, *[F.col(f"_first.{m}").alias(m) for m in measures])


def merge_feeds_deduplicated(messages: DataFrame, keep_key, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Inner join of the feeds after keeping one record per key in each feed.

    ``keep_key`` is a predicate on the decoded rows deciding which keys take
    part (for example, a strictly parseable time).
    """
    sides = []
    for spec, df in zip(feeds, keyed_feeds(messages, feeds, extra=("record_id", "broker_ts"))):
        sides.append(first_arrival_per_key(df.where(keep_key), spec.measures))
    return join_feeds(sides, JOIN_KEYS).select(*JOIN_KEYS, *MEASURES)
