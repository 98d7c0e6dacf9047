"""Readers for landed device documents in files: light-meter JSON and snapshot objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A polled light-meter answer: a room and its recent readings, or an error.
LIGHT_DOCUMENT_SCHEMA = "room_id string, measurements array<struct<timestamp:string,light_level:double>>, error string"


def read_light_documents(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Light-meter answers stored as JSON lines, with the nested schema declared.

    Declaring the schema avoids an inference pass over the files; malformed
    lines give null fields rather than failing the read.
    """
    reader = spark.readStream if stream else spark.read
    return reader.schema(LIGHT_DOCUMENT_SCHEMA).option("mode", "PERMISSIVE").json(path)


def list_objects(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List the files under ``path`` (recursively) without reading their content.

    Returns object_key (the path), last_modified and size_bytes.  ``glob``
    filters file names (for example ``*.csv``); the filter is case-sensitive.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(F.col("path").alias("object_key"), F.col("modificationTime").alias("last_modified"), F.col("length").alias("size_bytes"))


def read_snapshot_texts(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Whole snapshot files as (object_key, body) rows, one row per file."""
    texts = spark.read.text(paths, wholetext=True)
    return texts.select(F.col("_metadata.file_path").alias("object_key"), F.col("value").alias("body"))
