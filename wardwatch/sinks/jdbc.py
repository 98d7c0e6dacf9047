"""Relational readings table over JDBC: table creation and micro-batch appends.

These adapters need a reachable database and its JDBC driver at run time.
A JDBC append is at-least-once: a micro-batch replayed after a failure is
appended again, so downstream readers should deduplicate (see
``plans.readings.readings_replay_dedup``) or the table should carry a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardwatch.schemas import READING_COLUMNS

# Column types of the relational readings table, as it is created.
READINGS_COLUMN_TYPES = (
    "timestamp VARCHAR(50), room_id VARCHAR(50), humidity NUMERIC(10, 6), humidity_ratio NUMERIC(10, 6), "
    "co2 NUMERIC(10, 6), light_level NUMERIC(10, 6), temperature NUMERIC(10, 6)"
)


def create_readings_table_sql(table: str) -> str:
    """DDL creating the seven-column readings table if absent; no key or constraint."""
    return f"CREATE TABLE IF NOT EXISTS {table} ({READINGS_COLUMN_TYPES})"


def jdbc_write_options(url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000) -> dict[str, str]:
    """Options of a JDBC append; the column types apply if Spark creates the table."""
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), "createTableColumnTypes": READINGS_COLUMN_TYPES,
            **(properties or {})}


def jdbc_batch_appender(url: str, table: str, properties: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's readings over JDBC."""
    options = jdbc_write_options(url, table, properties)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*READING_COLUMNS).write.format("jdbc").options(**options).mode("append").save()
    return append
