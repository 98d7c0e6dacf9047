"""Recency operators: latest row per room, last N per room, tick retention.

"Latest" follows one rule everywhere: the greatest parsed time first, rows with
a null or unparseable time last; ties go to the smallest humidity, then
humidity_ratio, co2, light_level and temperature (nulls last), and finally to
the smallest time text, so the choice is deterministic.

The latest row per key is an aggregation (``min`` of an ordering struct), not
a window: each map task reduces its rows to one per key before the shuffle, so
a room holding a third of all rows costs no more than any other room.  Last-N
per key uses ``row_number() <= n``, which Spark plans with a group limit on
both sides of the shuffle, so at most N rows per key and map task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_stored_time
from wardwatch.schemas import HISTORY_LENGTH, MEASURES

TIME = "_time"


def with_reading_time(df: DataFrame, text_col: str = "timestamp", parse=parse_stored_time) -> DataFrame:
    """Add the parsed reading time ``_time`` (null when the text does not parse)."""
    return df.withColumn(TIME, parse(F.col(text_col)))


def newest_first_keys(time_col: str = TIME, tie_columns: Sequence[str] = MEASURES, text_col: str | None = "timestamp") -> list[Column]:
    """Sort keys, in order, that put the latest reading first."""
    keys = [F.col(time_col).desc_nulls_last()]
    keys += [F.col(c).asc_nulls_last() for c in tie_columns]
    if text_col:
        keys.append(F.col(text_col).asc_nulls_last())
    return keys


def _ordering_struct(time_col: str, tie_columns: Sequence[str], text_col: str | None) -> Column:
    # A struct whose ascending order is "latest first": explicit null flags
    # make nulls sort last whatever Spark's null ordering inside structs is.
    t = F.col(time_col)
    fields = [t.isNull().alias("t_null"), (F.lit("1970-01-01").cast("timestamp_ntz") - t).alias("t_neg")]
    for i, c in enumerate(tie_columns):
        fields += [F.col(c).isNull().alias(f"m{i}_null"), F.col(c).alias(f"m{i}")]
    if text_col:
        fields += [F.col(text_col).isNull().alias("s_null"), F.col(text_col).alias("s")]
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_col: str = TIME,
    tie_columns: Sequence[str] = MEASURES,
    text_col: str | None = "timestamp",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the ``columns`` of its latest row, plus ``extra_aggs``."""
    best = F.min(F.struct(_ordering_struct(time_col, tie_columns, text_col).alias("k"),
                          F.struct(*[F.col(c) for c in columns]).alias("r"))).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    return out.select(*keys, *[F.col(f"_best.r.{c}").alias(c) for c in columns if c not in keys],
                      *[a for a in out.columns if a not in keys and a != "_best"])


def latest_per_room(df: DataFrame, columns: Sequence[str] | None = None, room_col: str = "room_id") -> DataFrame:
    """Each non-null room's latest row, with ``columns`` (default: all but ``_time``).

    ``df`` must carry ``_time`` (see :func:`with_reading_time`).
    """
    cols = [c for c in (columns or df.columns) if c != TIME]
    picked = latest_per_key(df.where(F.col(room_col).isNotNull()), [room_col], cols)
    return picked.select(*cols)


def last_n_per_room(df: DataFrame, n: int = HISTORY_LENGTH, room_col: str = "room_id", rank_col: str = "rank") -> DataFrame:
    """Each non-null room's ``n`` latest rows (all if fewer), ranked 1 = latest."""
    w = Window.partitionBy(room_col).orderBy(*newest_first_keys())
    ranked = df.where(F.col(room_col).isNotNull()).withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)


def history_documents(df: DataFrame, value_col: str = "light_level", n: int = HISTORY_LENGTH, room_col: str = "room_id") -> DataFrame:
    """One row per room: its ``n`` latest (timestamp, value) pairs, oldest first."""
    recent = last_n_per_room(df, n, room_col, "_rank")
    nested = recent.groupBy(room_col).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_rank")).alias("o"), F.col("timestamp"), F.col(value_col)))).alias("_h")
    )
    return nested.select(room_col, F.transform("_h", lambda e: F.struct(e["timestamp"].alias("timestamp"), e[value_col].alias(value_col))).alias("measurements"))


def newest_ticks(df: DataFrame, n: int = HISTORY_LENGTH, time_col: str = TIME) -> DataFrame:
    """The ``n`` greatest distinct non-null times (a DataFrame of at most n rows)."""
    return df.where(F.col(time_col).isNotNull()).select(time_col).distinct().orderBy(F.col(time_col).desc()).limit(n)


def retain_recent_ticks(df: DataFrame, n: int = HISTORY_LENGTH, time_col: str = TIME) -> DataFrame:
    """Rows whose time is among the ``n`` newest distinct times across all rooms.

    The kept tick set has at most ``n`` rows, so broadcasting it is safe.
    """
    return df.join(F.broadcast(newest_ticks(df, n, time_col)), time_col, "left_semi")


def evicted_ticks(df: DataFrame, n: int = HISTORY_LENGTH, time_col: str = TIME) -> DataFrame:
    """Distinct non-null times that keeping the ``n`` newest would evict."""
    times = df.where(F.col(time_col).isNotNull()).select(time_col).distinct()
    return times.join(F.broadcast(newest_ticks(df, n, time_col)), time_col, "left_anti")
