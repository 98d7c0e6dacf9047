"""Merging the feeds although a sensor's message is missing.

Each measure's last sound value is carried forward for a while.  A busy
room's readings are not ordered in one task: they are cut into blocks as long
as a value is carried, and each block is given the values of the one before.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.times import epoch_seconds, format_stored_time, parse_wire_time
from wardwatch.functions.values import to_storage_decimal
from wardwatch.operators.decode import decode_records
from wardwatch.schemas import MEASURES


def sound_values(messages: DataFrame) -> DataFrame:
    """(room_id, time, measures): one row per room and reading time found in any feed.

    A measure is the storable value that arrived first, null if none did.
    """
    decoded = decode_records(messages, keep=("record_id", "broker_ts")).withColumn("time", parse_wire_time("timestamp"))
    arrived = [F.min(F.when(to_storage_decimal(m).isNotNull(), F.struct("broker_ts", "record_id", to_storage_decimal(m).alias("value"))))["value"].alias(m) for m in MEASURES]
    return decoded.where(F.col("room_id").isNotNull() & F.col("time").isNotNull()).groupBy("room_id", "time").agg(*arrived)


def carried_forward(readings: DataFrame, seconds: int = 900) -> DataFrame:
    """``sound_values`` rows with each measure's last value of at most ``seconds`` before.

    Columns: timestamp (as stored), room_id, the measures and ``fresh``, how
    many of them were measured at the row's own time.
    """
    fresh = reduce(add, [F.col(m).isNotNull().cast("int") for m in MEASURES])
    at = readings.withColumn("at", epoch_seconds("time")).withColumn("fresh", fresh)
    block = F.floor(F.col("at") / seconds)
    blocks = at.select("*", F.inline(F.array(F.struct(block.alias("block"), F.lit(True).alias("own")), F.struct((block + 1).alias("block"), F.lit(False).alias("own")))))
    before = Window.partitionBy("room_id", "block").orderBy("at").rangeBetween(-seconds, 0)
    filled = blocks.select("time", "room_id", "own", "fresh", *[F.last(m, ignorenulls=True).over(before).alias(m) for m in MEASURES])
    return filled.where("own").select(format_stored_time("time").alias("timestamp"), "room_id", *MEASURES, "fresh")
