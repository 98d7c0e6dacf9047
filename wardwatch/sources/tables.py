"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import is_folder


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Column pruning and filters applied later reach the Parquet scan, so a job
    reading two columns only reads those two.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly landed files.

    The table's own schema is used (file streams need one up front).  Files are
    picked up once each, in landing order; a checkpoint remembers which.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
