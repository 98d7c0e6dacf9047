"""Writers: per-minute snapshot files, versioned replacement."""

import os

from pyspark.sql import functions as F

from wardwatch.sinks.snapshots import export_minute_snapshots, read_minute_snapshots
from wardwatch.sinks.tables import publish_version

DDL = "tick string, timestamp string, room_id string, temperature double"


def test_snapshot_files_round_trip_and_rewrite_one_tick(spark, scratch):
    root = os.path.join(scratch, "snapshots")
    first = spark.createDataFrame([("2024-01-01T08-00-00", "2024-01-01T08:00:00", "kitchen", 72.5),
                                   ("2024-01-01T08-00-00", "2024-01-01T08:00:00", "kitchen", 72.5),
                                   ("2024-01-01T08-01-00", "2024-01-01T08:01:00", "bedroom", 68.0)], DDL)
    export_minute_snapshots(first, root)
    back = read_minute_snapshots(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, first.collect()))
    folders = sorted(d for d in os.listdir(root) if d.startswith("tick="))
    assert folders == ["tick=2024-01-01T08-00-00", "tick=2024-01-01T08-01-00"]
    assert all(":" not in name for name in folders)
    for d in folders:
        files = [f for f in os.listdir(os.path.join(root, d)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(root, d, files[0])) as fh:
            assert fh.readline().strip() == "timestamp,room_id,temperature"
    rewrite = spark.createDataFrame([("2024-01-01T08-01-00", "2024-01-01T08:01:00", "bedroom", 69.0)], DDL)
    export_minute_snapshots(rewrite, root)
    got = sorted(map(tuple, read_minute_snapshots(spark, root).collect()))
    assert got == sorted([tuple(r) for r in first.collect()][:2] + [tuple(rewrite.first())])


def test_versioned_replacement_switches_view(spark, scratch):
    old = spark.range(3).withColumn("v", F.lit("old"))
    publish_version(old, scratch, "versioned_table")
    publish_version(spark.range(2).withColumn("v", F.lit("new")), scratch, "versioned_table")
    rows = spark.table("versioned_table").collect()
    assert len(rows) == 2 and {r.v for r in rows} == {"new"}


def test_a_tick_has_one_file_of_a_fixed_name_whatever_its_rooms_are_called(spark, scratch):
    tick = ("2024-01-01T08-00-00", "2024-01-01T08:00:00")
    rows = [(*tick, room, 70.5) for room in ("a,b", 'say "a"', "ōkubo", None, "a,b")] + [(*tick, "kitchen", None)]
    for _ in range(2):
        export_minute_snapshots(spark.createDataFrame(rows, DDL), scratch)
    folder = os.path.join(scratch, f"tick={tick[0]}")
    assert [name for name in os.listdir(folder) if not name.startswith(".")] == ["snapshot.csv"]
    assert sorted(map(str, read_minute_snapshots(spark, scratch).collect())) == sorted(map(str, spark.createDataFrame(rows, DDL).collect()))
