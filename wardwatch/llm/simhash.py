"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set, so similar texts differ in few bits.  Two fingerprints
link at ``RADIUS`` differing bits or fewer, and linked documents form classes.

Finding the links: the 64 bits are cut into ``RADIUS + 2`` blocks.  At most
``RADIUS`` of them can hold a differing bit, so linked fingerprints agree on
two whole blocks, and comparing the fingerprints that share a pair of blocks
finds every link.  Such a bucket is compared bit-sliced: bit k of 64
fingerprints lies in one machine word, and one fingerprint meets all 64 at
once.  Bitwise counters add up the differences plane by plane, and words in
which every count has passed the radius are dropped.  A bucket over
``BUCKET`` fingerprints is split, and each pair of its parts is compared in a
group of its own, so no task holds a whole large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardwatch.llm.components import component_roots, cut
from wardwatch.llm.texts import text_column
from wardwatch.session import run_dir
from wardwatch.sinks.tables import write_and_read
from wardwatch.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints compared in one group at most (twice as many for split buckets).
BUCKET = 4096
#: Word comparisons held at once; each takes about 60 bytes.
SLAB = 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` blank-joined words (of all words, if fewer)."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    hashes = shingle_hashes(words, size)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint (bigint) of a text column."""
    return text_column(lambda: lambda texts: [fingerprint(t, size) for t in texts], "bigint")(text)


def _bit_planes(values: np.ndarray, slots: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(planes, used): bit k of the value in slot 64 * w + i is bit i of ``planes[k, w]``."""
    laid = np.zeros(n_words * 64, "<u8")
    laid[slots] = values
    bits = np.unpackbits(laid.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    filled = np.zeros(n_words * 64, np.uint8)
    filled[slots] = 1
    pack = lambda rows: np.packbits(rows, axis=-1, bitorder="little").view("<u8")
    return pack(np.ascontiguousarray(bits.T)), pack(filled)


def _within_radius(values: np.ndarray, planes: np.ndarray, rows: np.ndarray, words: np.ndarray, past: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare ``values[rows]`` with the 64 lanes of ``words``; lanes set in ``past`` are left out.

    The counters start so that the difference after the last allowed one
    carries out of their top bit.  Returns rows, words and lanes still within.
    """
    width = max(1, int(radius).bit_length())
    start = (1 << width) - 1 - radius
    counters = [np.full(len(rows), ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
    for k in range(64):
        carry = planes[k, words] ^ (np.uint64(0) - (values[rows] >> np.uint64(k) & np.uint64(1)))
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        past = past | carry
        if k % 8 == 7:
            live = past != ALL
            if not live.all():
                rows, words, past = rows[live], words[live], past[live]
                counters = [c[live] for c in counters]
                if not len(rows):
                    break
    return rows, words, ~past


def _join_classes(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest index of its class) after joining the classes of a and b."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked_classes(values: np.ndarray, groups: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each value, the smallest index it is linked with, directly or not, in its group.

    ``groups`` is sorted; only values of one group are compared.
    """
    n = len(values)
    labels = np.arange(n)
    if n < 2:
        return labels
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    size = np.diff(np.append(first, n))
    start = np.repeat(first, size)
    place = np.arange(n) - start
    last_word = np.cumsum((size + 63) // 64)
    word_base = np.repeat(last_word - (size + 63) // 64, size)
    word, lane = word_base + place // 64, place % 64
    planes, used = _bit_planes(values, word * 64 + lane, int(last_word[-1]))
    to_do = np.repeat(last_word, size) - word
    done = np.concatenate(([0], np.cumsum(to_do)))
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(done, done[at] + SLAB, "right")) - 1)
        rows = np.repeat(np.arange(at, end), to_do[at:end])
        words = word[rows] + np.arange(len(rows)) - (done[rows] - done[at])
        # A value meets only the later ones of its own word.
        own = np.where(words == word[rows], (np.uint64(2) << lane[rows].astype(np.uint64)) - np.uint64(1), np.uint64(0))
        rows, words, near = _within_radius(values, planes, rows, words, own | ~used[words], radius)
        lanes = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, other = np.nonzero(lanes)
        a = rows[hit]
        labels = _join_classes(labels, a, start[a] + (words[hit] - word_base[a]) * 64 + other)
        at = end
    return labels


def _links_of_sorted(radius: int):
    """Links (value, smallest linked value) of each group, from batches sorted by group."""

    def compare(values: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        labels = linked_classes(values.view(np.uint64), groups, radius)
        moved = labels != np.arange(len(labels))
        return pa.RecordBatch.from_pydict({"value": values[moved], "other": values[labels[moved]]})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate((rows, np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])), axis=1)
            if not rows.shape[1]:
                continue
            new = (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)
            groups = np.concatenate(([0], np.cumsum(new)))
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(groups, groups[-1]))
            if whole:
                yield compare(rows[0, :whole].copy(), groups[:whole])
                rows = rows[:, whole:]
        yield compare(rows[0].copy(), np.zeros(rows.shape[1], np.int64))

    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits, directly or through others.

    ``fingerprints`` has one distinct bigint column.  Within a group compared
    together each value is linked to the smallest one of its class, so n equal
    neighbours give n - 1 links and not all pairs.
    """
    value = F.col(fingerprints.columns[0])
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    block = [F.shiftrightunsigned(value, a).bitwiseAND((1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    keys = [F.lit(t << 2 * width).bitwiseOR(F.shiftleft(x, width)).bitwiseOR(y) for t, (x, y) in enumerate(combinations(block, 2))]
    keyed = fingerprints.select(value.alias("value"), F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / bucket).cast("long")
    placed = keyed.join(shared, "key").select("value", "key", parts.alias("parts"), F.pmod(F.xxhash64("value"), parts).alias("part"))
    pair = F.expr("CASE WHEN parts = 1 THEN array(0L) ELSE transform(filter(sequence(0L, parts - 1), p -> p != part), p -> least(p, part) * 262144 + greatest(p, part)) END")
    grouped = placed.select("value", "key", F.explode(pair).alias("parts"))
    return (grouped.repartition("key", "parts").sortWithinPartitions("key", "parts")
                   .mapInArrow(_links_of_sorted(radius), "value bigint, other bigint").distinct())


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct`` (one row per fingerprint ``value``) with the ``root`` that all fingerprints of a class share."""
    roots = component_roots(fingerprint_links(distinct.select("value"), radius))
    return distinct.join(roots.withColumnRenamed("node", "value"), "value", "left").withColumn("root", F.coalesce("root", "value"))


def near_duplicate_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id among the documents reachable over
    links.  Null and blank texts have fingerprint zero and link like any
    other; a row without doc_id keeps its row and takes its class's id, which
    is null if no row of the class has one.  Repeated rows are kept.
    """
    prints = cut(documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("value")))
    rooted = _with_roots(prints.groupBy("value").agg(F.min("doc_id").alias("first_id")), radius)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = cut(rooted.join(smallest, "root").select("value", "component_id"))
    return prints.join(classes, "value").select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_class(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with one row of each near-duplicate class, all columns kept.

    The row with the smallest doc_id stays, and one without doc_id only if its
    class has no other.  Rows are told apart by a number of their own, so
    different texts under one doc_id are judged separately.
    """
    numbered = documents.select(F.struct("*").alias("document"), fingerprint_column(F.col("text"), shingle_words).alias("value"), F.monotonically_increasing_id().alias("row"))
    # Written, as the numbers must not change between the two uses.
    numbered = write_and_read(numbered, f"{run_dir(documents.sparkSession, 'near-duplicates')}/numbered")
    doc_id = F.col("document.doc_id")
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")).alias("first")
    rooted = _with_roots(numbered.groupBy("value").agg(first), radius)
    chosen = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(chosen, "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, fingerprint, component_id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
