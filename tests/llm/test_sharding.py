"""Sharding: even shares, few moves when shards change, equal keys together."""

from collections import Counter

import pytest

from wardwatch.llm.sharding import lookup_table, place_on_shards


def test_shares_are_even_and_few_slots_move():
    names = [f"n{i}" for i in range(20)]
    table = lookup_table(names, 2003)
    shares = Counter(table)
    assert set(shares) == set(range(20)) and max(shares.values()) - min(shares.values()) <= 1
    fewer = lookup_table(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.15 * len(table)


def test_wrong_tables_are_refused():
    for names, slots in (([], 7), (["a", "a"], 7), (["a"], 8), (list("abcdefgh"), 7)):
        with pytest.raises(ValueError):
            lookup_table(names, slots)


def test_rows_keep_their_shard(spark):
    df = spark.createDataFrame([(i % 500, 0) for i in range(2000)] + [(None, 0), (None, 0)], "doc_id bigint, slot int")
    got = place_on_shards(df, "doc_id", ["a", "b", "c"], 101).collect()
    assert len(got) == 2002 and len({(r["doc_id"], r["shard"]) for r in got}) == 501
    assert min(Counter(r["shard"] for r in got).values()) > 500
    assert place_on_shards(df.limit(0), "doc_id").count() == 0
