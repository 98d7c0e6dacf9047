"""SimHash fingerprints, links and classes against plain comparisons of all pairs."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from wardwatch.llm.components import component_roots
from wardwatch.llm.simhash import RADIUS, fingerprint, fingerprint_links, linked_classes, near_duplicate_classes, one_per_class


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(values: list[int], radius: int) -> list[int]:
    """The smallest index reachable from each value."""
    labels = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and labels[j] > labels[i]:
                    labels[j], changed = labels[i], True
    return labels


def near_values(n: int, seed: int) -> list[int]:
    """Distinct values in clusters and chains, and some far from all others."""
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(1 + n // 4)}
    while len(values) < n:
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.choice((1, 3, 4, 5, 6))):
            value ^= 1 << bit
        values.add(value)
    return sorted(values)[:n]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_a_plain_computation():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 200):
        text = "".join(rng.choice(("Word", "ÉTÉ", "a", "B c", "x,y")) + rng.choice((" ", "\n", "\t ")) for _ in range(n))
        assert fingerprint(text.encode()) & (1 << 64) - 1 == plain_fingerprint(text)


def test_classes_within_groups_match_all_pairs():
    groups = [near_values(n, n) for n in (1, 2, 63, 64, 65, 200)]
    values = np.array([v for g in groups for v in g], np.uint64)
    labels = linked_classes(values, np.repeat(np.arange(len(groups)), list(map(len, groups))))
    at = 0
    for group in groups:
        assert [x - at for x in labels[at : at + len(group)]] == plain_classes(group, RADIUS)
        at += len(group)


def test_links_connect_what_all_pairs_connect_even_in_split_buckets(spark):
    values = near_values(300, 7)
    # One cluster that agrees on whole blocks, larger than a bucket may be.
    values = sorted({*values, *(values[0] ^ (1 << a | 1 << b) for a in range(12) for b in range(a))})
    expected = plain_classes(values, RADIUS)
    df = spark.createDataFrame([(signed(v),) for v in values], "value bigint")
    for bucket in (16, 4096):
        roots = {r["node"]: r["root"] for r in component_roots(fingerprint_links(df, bucket=bucket)).collect()}
        classes = {}
        for value, label in zip(values, expected):
            classes.setdefault(label, set()).add(roots.get(signed(value), signed(value)))
        assert all(len(found) == 1 for found in classes.values())
        assert len({min(found) for found in classes.values()}) == len(classes)


def test_documents_of_a_class_share_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, "something else entirely in few words"), (8, None), (2, ""), (2, ""), (None, text), (11, " \n")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, value string")
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in near_duplicate_classes(df).collect())
    assert got == [(-1, 3), (2, 2), (2, 2), (3, 3), (5, 3), (7, 7), (8, 2), (9, 3), (11, 2)]
    kept = one_per_class(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [2, 3, 7]


def test_one_row_of_each_class_stays_even_where_ids_repeat_or_lack(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(500)) for letter in "abc")
    # Id 5 has a copy of id 1's text and a text of its own, which must not go with the copy.
    rows = [(1, a), (5, a), (5, b), (5, b), (None, b), (None, c), (None, c)]
    kept = one_per_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["text"][0]) for r in kept) == [(-1, "c"), (1, "a"), (5, "b")]


def test_an_empty_table_has_no_classes(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_classes(df).collect() == [] and one_per_class(df).collect() == []


def test_long_chains_end_at_their_smallest_node(spark):
    nodes = list(range(100))
    random.Random(3).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(200, 200), (None, 3), (301, 300)], "a bigint, b bigint")
    assert {(r["node"], r["root"]) for r in component_roots(links).collect()} == {(n, 0) for n in range(1, 100)} | {(301, 300)}
