"""Relational readings table over JDBC: reader options and a partitioned read.

These adapters only build Spark reader options; they need a reachable
database and its JDBC driver on the classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.schemas import READING_COLUMNS


def jdbc_read_options(url: str, table: str | None = None, query: str | None = None, properties: dict[str, str] | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
                      num_partitions: int | None = None, fetch_size: int = 10000) -> dict[str, str]:
    """Options of a JDBC read of ``table`` or of the result of ``query``.

    With a partition column and bounds, Spark reads the table in
    ``num_partitions`` parallel range queries instead of one connection.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    if table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    if partition_column is not None:
        if table is None or None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs a table, both bounds and a partition count")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound), upperBound=str(upper_bound),
                    numPartitions=str(num_partitions))
    return opts


def read_readings_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` on the readings database and name its seven columns in order."""
    df = spark.read.format("jdbc").options(**jdbc_read_options(url, query=query, properties=properties)).load()
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns, READING_COLUMNS)])
