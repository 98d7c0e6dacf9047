"""Table writers: plain writes, versioned replacement and reject tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the written table with the same columns.

    Reading back what was written cuts the lineage, so an executor lost later
    only costs a re-read of this table, never a recomputation of the job.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def point_table(df: DataFrame, table: str, path: str) -> None:
    """Make the catalog table ``table`` read the Parquet files of ``path``, which hold ``df``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table):
        raise ValueError(f"not a plain table name: {table!r}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet", df.schema)


def publish_version(df: DataFrame, root: str, table: str) -> str:
    """Replace a catalog table atomically: write a new version folder, then point the table to it.

    The table switches only after every file is written, so no reader ever
    sees a half-written table; if the write fails, it keeps its old rows.  The
    previous version stays until its owner removes it.
    """
    path = write_table(df, os.path.join(root, f"version-{uuid.uuid4().hex[:16]}"))
    point_table(df, table, path)
    return path


def write_rejects(rejects: DataFrame, path: str) -> str:
    """Write rejected rows (each with its ``reason``) to a reject table."""
    return write_table(rejects, path, mode="append")
