"""Per-minute CSV snapshot export, the layout temperature devices publish."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import make_folder
from wardwatch.sinks.files import open_folder

SNAPSHOT_SCHEMA = "timestamp string, room_id string, temperature double, tick string"
SNAPSHOT_COLUMNS = ("timestamp", "room_id", "temperature")


def write_snapshots(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Write (tick, line) rows, sorted by tick, to one headed file per tick; gives the number of files.

    A file gets its name once it is whole, and takes the place of the tick's
    earlier one.
    """
    files, top = open_folder(root)
    lines = ((tick, line) for batch in batches for tick, line in zip(batch["tick"].to_pylist(), batch["line"].to_pylist()))
    count = 0
    for tick, rows in groupby(lines, key=lambda row: row[0]):
        folder = posixpath.join(top, f"tick={tick}")
        files.create_dir(folder)
        unfinished = posixpath.join(folder, f".{uuid.uuid4().hex}")
        with files.open_output_stream(unfinished, compression=None, buffer_size=1 << 16) as out:
            out.write((",".join(SNAPSHOT_COLUMNS) + "\n").encode())
            for _, line in rows:
                out.write(line + b"\n")
        files.move(unfinished, posixpath.join(folder, "snapshot.csv"))
        count += 1
    yield pa.RecordBatch.from_pydict({"files": pa.array([count], pa.int64())})


def export_minute_snapshots(rows: DataFrame, root: str) -> DataFrame:
    """Write one headed CSV file per ``tick`` under ``root``; return the rows written.

    ``rows`` has ``tick`` (a colon-free time text naming the file's folder),
    ``timestamp``, ``room_id`` and ``temperature``.  Each tick's rows go to one
    task, so each tick folder holds exactly one file.  Rewriting a tick
    replaces only that tick's file and leaves others.  Tasks put their files in
    place themselves: there are as many files as reading times, too many for
    one final step to move.
    """
    spark = rows.sparkSession
    make_folder(spark, root)
    # A fixed number of tasks, as the work lies in the files, not in their bytes.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    lines = rows.select("tick", F.to_csv(F.struct(*SNAPSHOT_COLUMNS)).cast("binary").alias("line")).repartition(tasks, "tick").sortWithinPartitions("tick")
    lines.mapInArrow(lambda batches: write_snapshots(batches, root), "files bigint").agg(F.sum("files")).collect()
    return rows.select("tick", "timestamp", "room_id", F.col("temperature").cast("double"))


def read_minute_snapshots(spark, root: str) -> DataFrame:
    """Read an export of :func:`export_minute_snapshots` back, with its ticks."""
    back = spark.read.schema(SNAPSHOT_SCHEMA).option("header", True).csv(root)
    return back.select("tick", "timestamp", "room_id", "temperature")
