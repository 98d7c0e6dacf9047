"""Connector adapters: option building (no live service) and the topic archive."""

import os

import pytest

from wardwatch.sinks.jdbc import create_readings_table_sql, jdbc_write_options
from wardwatch.sinks.topics import publish_to_archive
from wardwatch.sources.jdbc import jdbc_read_options


def test_jdbc_read_options():
    # A made-up connection string for the test.
    url = "jdbc:postgresql://db.example:5432/sensors"
    q = jdbc_read_options(url, query="SELECT 1")
    assert q["query"] == "SELECT 1" and "dbtable" not in q
    t = jdbc_read_options(url, table="readings", partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4)
    assert (t["partitionColumn"], t["lowerBound"], t["upperBound"], t["numPartitions"]) == ("id", "0", "100", "4")
    with pytest.raises(ValueError):
        jdbc_read_options(url)
    with pytest.raises(ValueError):
        jdbc_read_options(url, query="SELECT 1", partition_column="id", lower_bound=0, upper_bound=1, num_partitions=2)


def test_jdbc_write_options_and_ddl():
    opts = jdbc_write_options("jdbc:postgresql://db.example/sensors", "readings")
    assert opts["dbtable"] == "readings" and "NUMERIC(10, 6)" in opts["createTableColumnTypes"]
    assert create_readings_table_sql("readings").startswith("CREATE TABLE IF NOT EXISTS readings (timestamp VARCHAR(50)")


def test_archive_is_partitioned_by_topic(spark, scratch):
    records = spark.createDataFrame([("luxmeter", b"k", "{}"), ("carbonsense", None, "{}")], "topic string, msg_key binary, msg_value string")
    path = os.path.join(scratch, "archive")
    publish_to_archive(records, path)
    assert {"topic=carbonsense", "topic=luxmeter"} <= set(os.listdir(path))
    back = spark.read.parquet(path).where("topic = 'luxmeter'")
    assert [(r.msg_key, r.msg_value) for r in back.collect()] == [(b"k", "{}")]


def test_command_line_runs_a_job(spark, data_root, scratch):
    from wardwatch.__main__ import find_job, main
    from wardwatch.plans import readings

    assert find_job("latest_reading_per_room") is readings.latest_reading_per_room
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    out = os.path.join(scratch, "latest")
    assert main(["latest_reading_per_room", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == readings.latest_reading_per_room(spark, os.path.join(data_root, "sf0.001")).count()
