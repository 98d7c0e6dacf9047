"""The continuous sensor merge: four topics in, merged readings out.

Records are decoded per topic, inner-joined on the exact (reading-time text,
room id) key, converted to storage types and appended to the readings table
each micro-batch; unstorable rows go to rejects.

Without a watermark every decoded record is kept, so a message arriving days
late still joins, and the result equals the batch merge over the same records.
They are kept as tables: the state of a stream-stream join would hold them all
in the executors, row by row.  With a watermark (:func:`start_watermarked_merge`), the
reading time is parsed before the join, records that the watermark has passed
are no longer kept and those that arrive after it are dropped.  The watermark moves between
micro-batches, so an archive is admitted in order of arrival, a stretch of
time in each (:func:`admit_by_arrival`).
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from wardwatch.functions.times import parse_wire_time
from wardwatch.operators import align
from wardwatch.operators.decode import stored_form
from wardwatch.schemas import FEEDS, JOIN_KEYS, MEASURES, READING_COLUMNS, READINGS_DDL
from wardwatch.session import make_folder, path_exists, run_dir
from wardwatch.sinks.tables import write_table
from wardwatch.sources.topics import archive_stream
from wardwatch.streaming.runner import BATCH_COLUMN, fan_out, read_batch_table, run_until_caught_up, write_batch_output


#: Archive files admitted per micro-batch, so a first run doesn't take all at once.
FILES_PER_BATCH = 500


def create_readings_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the readings table if absent: seven columns, no key or constraint.

    Rows are stored per ingest batch, so a replayed batch replaces its own rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({READINGS_DDL}, {BATCH_COLUMN} bigint) "
              f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{path}'")


def _outputs(readings_root: str, rejects_root: str):
    return {
        "readings": (readings_root, lambda b: b.where(F.col("reject_reason").isNull()).select(*READING_COLUMNS), ()),
        "rejects": (rejects_root, lambda b: b.where(F.col("reject_reason").isNotNull()).select(*READING_COLUMNS, F.col("reject_reason").alias("reason")), ()),
    }


def join_arrivals(feeds_root: str, process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function joining new records with each other and with all earlier ones.

    The decoded feeds are kept as tables in ``feeds_root``.  Of the earlier
    records, only those with a key of the micro-batch take part, and only files
    that reach into its span of reading times are read.  ``process`` gets the
    merged readings that hold a new record.
    """
    def join(batch: DataFrame, batch_id: int) -> None:
        spark, feeds = batch.sparkSession, []
        for spec, feed in zip(FEEDS, align.keyed_feeds(batch)):
            root = os.path.join(feeds_root, spec.topic)
            write_batch_output(feed, root, batch_id)
            stored = spark.read.schema(StructType([*feed.schema, StructField(BATCH_COLUMN, LongType())])).parquet(root)
            feeds.append(stored.where(F.col(BATCH_COLUMN) <= batch_id))
        arrived = reduce(DataFrame.union, [feed.where(F.col(BATCH_COLUMN) == batch_id).select(*JOIN_KEYS) for feed in feeds])
        keys = arrived.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch_id:
                first, last = keys.agg(F.min("timestamp"), F.max("timestamp")).first()
                feeds = [feed.where(F.col("timestamp").between(F.lit(first), F.lit(last))).join(keys, list(JOIN_KEYS), "left_semi") for feed in feeds]
            process(stored_form(align.join_copies(feeds, earlier=F.col(BATCH_COLUMN) < batch_id)), batch_id)
        finally:
            keys.unpersist()
    return join


def start_sensor_merge(records: DataFrame, readings_root: str, rejects_root: str, checkpoint: str, **run) -> StreamingQuery:
    """Run the merge over a stream of topic records (archive or broker).

    The decoded feeds, with which later records are joined, are kept beside
    the checkpoint.
    """
    outputs = fan_out(_outputs(readings_root, rejects_root))
    return run_until_caught_up(records, join_arrivals(f"{checkpoint.rstrip('/')}-feeds", outputs), checkpoint, **run)


def sensor_merge_stream(spark: SparkSession, data_dir: str, state: str | None = None, table: str | None = None) -> DataFrame:
    """Merge the archived sensor topics as a stream into a readings table.

    Runs until the archive is caught up and returns the readings table.
    ``state`` is the folder of the checkpoint and the readings: called again
    with it, the job resumes after the last committed batch.  Without it, each
    call starts anew.  ``table`` names the table, by default after the folder.
    """
    root = state or run_dir(spark, "sensor_merge_stream")
    readings_root = make_folder(spark, os.path.join(root, "readings"))
    table = table or "readings_" + re.sub(r"\W", "_", os.path.basename(root.rstrip("/")))
    create_readings_table(spark, table, readings_root)
    start_sensor_merge(archive_stream(spark, data_dir, max_files_per_trigger=FILES_PER_BATCH), readings_root, os.path.join(root, "rejects"), os.path.join(root, "checkpoint"))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select(*READING_COLUMNS)


def timed_records(records: DataFrame) -> DataFrame:
    """The records of all feeds with their reading time in ``event_time``; ``topic`` names the feed."""
    feeds = [feed.withColumn("topic", F.lit(spec.topic)) for spec, feed in zip(FEEDS, align.keyed_feeds(records))]
    rows = reduce(lambda above, feed: above.unionByName(feed, allowMissingColumns=True), feeds)
    return rows.withColumn("event_time", F.unix_seconds(parse_wire_time("timestamp").cast("timestamp"))).where(F.col("event_time").isNotNull())


def watermark(rows: DataFrame, delay: str) -> int | None:
    """The time ``delay`` before the newest reading of the feed that is furthest behind; none until every feed has one."""
    newest = rows.groupBy("topic").agg(F.timestamp_seconds(F.max("event_time")).alias("newest"))
    return newest.agg(F.when(F.count("*") == len(FEEDS), F.unix_seconds(F.min("newest") - F.expr(f"INTERVAL '{delay}'")))).first()[0]


def join_within_watermark(kept_root: str, delay: str, process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function joining new records with each other and with earlier ones that aren't late yet.

    Records at or before the watermark are dropped.  What a micro-batch leaves
    after its watermark is kept in a folder of its own in ``kept_root``, the
    only one that the next micro-batch reads.  ``process`` gets the merged
    readings that hold a new record.
    """
    def join(batch: DataFrame, batch_id: int) -> None:
        spark, arrived = batch.sparkSession, timed_records(batch)
        before = os.path.join(kept_root, f"{BATCH_COLUMN}={batch_id - 1}")
        if not batch_id:
            make_folder(spark, before)
        kept = spark.read.schema(arrived.schema).parquet(before)
        passed = watermark(kept, delay)
        if passed is not None:
            arrived = arrived.where(F.col("event_time") > passed)
        rows = arrived.withColumn("earlier", F.lit(False)).union(kept.withColumn("earlier", F.lit(True))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feeds = [rows.where(F.col("topic") == spec.topic) for spec in FEEDS]
            process(stored_form(align.join_copies(feeds, earlier=F.col("earlier"))), batch_id)
            passed = watermark(rows, delay)
            # The newest reading of each feed stays, so the watermark follows from what is kept.
            write_batch_output(rows.drop("earlier").where(F.lit(True) if passed is None else F.col("event_time") >= passed), kept_root, batch_id)
        finally:
            rows.unpersist()
    return join


def start_watermarked_merge(records: DataFrame, out_path: str, checkpoint: str, delay: str = "15 minutes", **run) -> StreamingQuery:
    """Merge over a stream of topic records with an event-time watermark, which bounds what is kept for later joins.

    The reading time is part of the join key, so once the watermark passes a
    minute, its records are no longer kept; later ones are dropped.  They lie
    beside the checkpoint.
    """
    def store(merged: DataFrame, batch_id: int) -> None:
        write_batch_output(merged.where(F.col("reject_reason").isNull()).select(*READING_COLUMNS), out_path, batch_id)
    return run_until_caught_up(records, join_within_watermark(f"{checkpoint.rstrip('/')}-kept", delay, store), checkpoint, **run)


def admit_by_arrival(arrivals: str, stretch: str, admit: Callable[[], object]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands records on in order of arrival.

    The records that reached the broker within one ``stretch`` of time are
    written to a folder of their own in ``arrivals``, then ``admit`` is called
    to process what is new there.  A replayed batch keeps the stretches it has
    written whole, so none is admitted twice.
    """
    begin = F.coalesce(F.window(F.col("broker_ts").cast("timestamp"), stretch)["start"], F.lit(0).cast("timestamp"))

    def hand_on(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = batch.withColumn("_begin", F.unix_seconds(begin))
        # One row per stretch of the archive's time span.
        for (start,) in numbered.select("_begin").distinct().orderBy("_begin").collect():
            folder = os.path.join(arrivals, f"batch-{batch_id}-from-{start}")
            if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
                write_table(numbered.where(F.col("_begin") == start).drop("_begin"), folder)
            admit()
    return hand_on


def watermarked_feed_join(spark: SparkSession, data_dir: str, state: str | None = None, stretch: str = "30 days", delay: str = "15 minutes") -> DataFrame:
    """The archived topics merged with a watermark: readings that arrive late are dropped.

    A reading is late if its time lies more than ``delay`` before the newest
    reading of the earlier stretches, so shorter stretches are stricter and
    join fewer records at once, but take more micro-batches.  Called again with the same
    ``state`` folder, it reads only what landed since.
    """
    root = state or run_dir(spark, "watermarked_feed_join")
    out, arrivals = os.path.join(root, "readings"), make_folder(spark, os.path.join(root, "arrivals"))
    landed = archive_stream(spark, data_dir)
    admitted = lambda: spark.readStream.schema(landed.schema).option("recursiveFileLookup", True).parquet(arrivals)
    merge = lambda: start_watermarked_merge(admitted(), out, os.path.join(root, "checkpoint"), delay)
    run_until_caught_up(landed, admit_by_arrival(arrivals, stretch, merge), os.path.join(root, "landed"))
    return spark.read.schema(READINGS_DDL).parquet(make_folder(spark, out)).select(*READING_COLUMNS)


def read_merged(spark: SparkSession, readings_root: str) -> DataFrame:
    """The readings written by :func:`start_sensor_merge`."""
    return read_batch_table(spark, readings_root).select(*READING_COLUMNS)
