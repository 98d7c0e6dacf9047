"""Publishing keyed topic records: to a broker, or to a topic-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_to_archive(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records (topic, msg_key, msg_value, ...) to an archive, one folder per topic.

    Readers filtering on a topic then read only that topic's folder.
    """
    records.write.mode(mode).partitionBy("topic").parquet(path)


def broker_write_options(bootstrap_servers: str) -> dict[str, str]:
    """Options of a Kafka write; each row's ``topic`` column names its topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def publish_to_broker(records: DataFrame, bootstrap_servers: str) -> None:
    """Send records to their topics on a Kafka broker (needs the Kafka connector)."""
    out = records.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").cast("binary").alias("value"))
    out.write.format("kafka").options(**broker_write_options(bootstrap_servers)).save()
