"""Stable, even placement of documents on shards through a lookup table.

Each shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot it prefers that is
still free, until the table is full.  Every shard so gets its share of slots
within one, and adding or removing a shard moves few of the others' slots.
A document's slot is its key's hash modulo the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardwatch.sources.tables import read_table

#: A prime, at least 100 times the number of shards for shares within 1 %.
SLOTS = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(256))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot.

    ``slots`` must be prime, so that every step visits all slots.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need one distinct name each")
    if slots < len(shards) or slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the table size must be a prime of at least {len(shards)}: {slots}")
    place = [xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table = [-1] * slots
    filled = 0
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            filled += 1
            if filled == slots:
                return table


def place_on_shards(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The ``key`` of each row with its ``slot`` and ``shard``.

    The lookup table has ``slots`` rows whatever the data, so it is broadcast
    and each row is placed in constant time, without a shuffle.  Equal keys
    share a shard; null keys share the shard of slot 0.
    """
    table = rows.sparkSession.createDataFrame([(slot, shards[s]) for slot, s in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    slot = F.when(F.col(key).isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.lit(slots))).cast("int")
    return rows.select(key, slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    return place_on_shards(read_table(spark, data_dir, "documents"), "doc_id")
