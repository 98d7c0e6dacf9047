"""On and off commands from predicted occupancy.

A room's readings are compared within each day, and the days by one row each,
so no task orders all readings of a busy room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMMANDS = {1: "on", 0: "off"}


def switch_commands(scored: DataFrame) -> DataFrame:
    """(room_id, timestamp, command, until) from (room_id, timestamp, prediction).

    One row for a room's first reading and for each whose class differs from
    the reading before.  ``timestamp`` is stored text, one row per room and
    time; ``until`` is the room's next command, null for its last.
    """
    day, days = Window.partitionBy("room_id", "day").orderBy("timestamp"), Window.partitionBy("room_id").orderBy("day")
    rows = scored.withColumn("day", F.substring("timestamp", 1, 10))
    ends = rows.groupBy("room_id", "day").agg(F.max_by("prediction", "timestamp").alias("last"))
    ends = ends.select("room_id", "day", F.lag("last").over(days).alias("day_before"))
    before = F.coalesce(F.col("earlier"), F.col("day_before"))
    switches = (rows.withColumn("earlier", F.lag("prediction").over(day)).join(ends, ["room_id", "day"])
                    .where(before.isNull() | (F.col("prediction") != before)))
    later = switches.groupBy("room_id", "day").agg(F.min("timestamp").alias("first"))
    later = later.select("room_id", "day", F.lead("first").over(days).alias("day_after"))
    command = F.when(F.col("prediction") == 1, COMMANDS[1]).otherwise(COMMANDS[0])
    return (switches.withColumn("next", F.lead("timestamp").over(day)).join(later, ["room_id", "day"])
                    .select("room_id", "timestamp", command.alias("command"), F.coalesce("next", "day_after").alias("until")))
