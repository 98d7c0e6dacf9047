"""Documents that contain benchmark items.

The benchmark is the indexed side: an inverted index holds, for each word, the
items it occurs in and its share of their BM25 weight, in blocks with the
largest share of each.  Every training document is cut into overlapping
passages, and each passage queries the index for all items of which it holds
at least ``RETRIEVED`` of the weight.  Block-max WAND skips what can't reach
that: passages in which rare words, and the most that common words give any
item, don't add up to it for one item, then items, then blocks.  A retrieved item counts as contained if word sequences of both its
question and its answer occur in the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.llm.texts import plain_words, text_column
from wardwatch.sources.tables import read_table

K1, B = 1.2, 0.75
RETRIEVED = 0.6
OVERLAP = 0.6
SEQUENCE_WORDS = 3
LEAST_PASSAGE = 64
BLOCK = 64
#: Words in over this share of the items are common.
COMMON = 0.02
#: Benchmark text indexed at once; a larger benchmark is checked in parts, with equal results.
INDEX_BYTES = 32_000_000

LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double, first_word: bigint>>"


class Item(NamedTuple):
    """A benchmark item's id and the word sequences of its two parts."""

    item_id: int
    question: set[tuple[bytes, ...]]
    answer: set[tuple[bytes, ...]]


def sequences(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of ``SEQUENCE_WORDS`` words (the whole, if shorter)."""
    size = min(SEQUENCE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(size))))


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """An item's words up to its last question mark, or else first half, and the rest."""
    at = text.rfind(b"?") + 1
    question, answer = plain_words(text[:at]), plain_words(text[at:])
    if question and answer:
        return question, answer
    words = question + answer
    return words[: (len(words) + 1) // 2], words[(len(words) + 1) // 2 :]


class Statistics(NamedTuple):
    """What BM25 weights depend on: items, words in all, in the longest item, and items with a word."""

    n_items: int
    n_words: int
    longest: int
    items_with: dict[bytes, int]


class BenchmarkIndex:
    """Inverted index of benchmark items with block-wise maxima.

    ``rows`` may be a part of the benchmark whose ``statistics`` are given;
    otherwise they are those of ``rows``.
    """

    def __init__(self, rows: list[tuple[int, str]], statistics: Statistics | None = None):
        texts = [(item, text.encode()) for item, text in sorted(r for r in rows if None not in r) if plain_words(text.encode())]
        counts = [Counter(plain_words(text)) for _, text in texts]
        self.items = [Item(item, *map(sequences, question_and_answer(text))) for item, text in texts]
        sizes = [sum(c.values()) for c in counts]
        whole = statistics or Statistics(len(counts), sum(sizes), max(sizes, default=0), Counter(word for c in counts for word in c))
        #: Each run of this many words lies whole in one passage.
        self.step = max(LEAST_PASSAGE, whole.longest)
        mean = whole.n_words / max(1, whole.n_items)
        idf = {word: math.log(1 + (whole.n_items - n + 0.5) / (n + 0.5)) for word, n in whole.items_with.items()}
        self.postings: dict[bytes, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for number, count in enumerate(counts):
            size = sum(count.values())
            weight = {w: idf[w] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size / mean)) for w, tf in count.items()}
            total = sum(weight.values())
            for word, value in weight.items():
                self.postings[word][0].append(number)
                self.postings[word][1].append(value / total)
        self.postings = dict(self.postings)
        self.blocks = {word: [max(shares[i : i + BLOCK]) for i in range(0, len(shares), BLOCK)] for word, (_, shares) in self.postings.items()}
        self.best = {word: max(maxima) for word, maxima in self.blocks.items()}
        # Common words together give no item more than ``common_share``, which is
        # far less than the sum of their best shares in different items.
        shares = np.zeros(len(counts))
        for word, (numbers, values) in self.postings.items():
            if len(numbers) > COMMON * len(counts):
                shares[numbers] += values
        self.common_share = float(shares.max(initial=0.0))
        self.rare = {word: share for word, share in self.best.items() if len(self.postings[word][0]) <= COMMON * len(counts)}

    def search(self, words: set[bytes], least: float = RETRIEVED) -> list[tuple[int, float]]:
        """(item number, share of its weight) of all items with at least ``least``."""
        end = len(self.items)
        cursors = [[self.postings[w][0][0], 0, w] for w in words if w in self.postings]
        found = []
        while True:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, end
            for reach, (number, _, word) in enumerate(cursors):
                bound += self.best[word]
                if bound >= least - 1e-9:
                    pivot = number
                    break
            if pivot == end:
                return found
            while reach + 1 < len(cursors) and cursors[reach + 1][0] == pivot:
                reach += 1
            # The blocks in which the pivot would lie, and where the first of them ends.
            bound, next_number = 0.0, end
            for cursor in cursors[: reach + 1]:
                numbers, block = self.postings[cursor[2]][0], bisect_left(self.postings[cursor[2]][0], pivot, cursor[1]) // BLOCK
                if block * BLOCK < len(numbers):
                    bound += self.blocks[cursor[2]][block]
                    if (block + 1) * BLOCK < len(numbers):
                        next_number = min(next_number, numbers[(block + 1) * BLOCK])
            if bound >= least - 1e-9:
                score, next_number = 0.0, pivot + 1
                for cursor in cursors[: reach + 1]:
                    numbers, shares = self.postings[cursor[2]]
                    at = bisect_left(numbers, pivot, cursor[1])
                    score += shares[at] if at < len(numbers) and numbers[at] == pivot else 0.0
                if score >= least - 1e-9:
                    found.append((pivot, score))
            elif reach + 1 < len(cursors):
                next_number = min(next_number, cursors[reach + 1][0])
            next_number = max(next_number, pivot + 1)
            for cursor in cursors[: reach + 1]:
                numbers = self.postings[cursor[2]][0]
                cursor[1] = bisect_left(numbers, next_number, cursor[1])
                cursor[0] = numbers[cursor[1]] if cursor[1] < len(numbers) else end

    def most_by_rare_words(self, words: set[bytes]) -> float:
        """The largest share of its weight that rare words alone give an item."""
        shares: dict[int, float] = {}
        for word in self.rare.keys() & words:
            for number, share in zip(*self.postings[word]):
                shares[number] = shares.get(number, 0.0) + share
        return max(shares.values(), default=0.0)

    def leaks(self, text: bytes) -> list[tuple]:
        """The items a text contains, each with its best passage, in order of item id."""
        words = plain_words(text)
        rare, least = self.rare, RETRIEVED - self.common_share - 1e-6
        bounds = np.concatenate(([0.0], np.cumsum(np.fromiter((rare.get(w, 0.0) for w in words), np.float64, len(words)))))
        starts = np.arange(0, max(1, len(words) - self.step), self.step)
        reached = bounds[np.minimum(starts + 2 * self.step, len(words))] - bounds[starts] >= least
        found: dict[int, tuple] = {}
        for start in starts[reached].tolist():
            passage = words[start : start + 2 * self.step]
            distinct = set(passage)
            if self.most_by_rare_words(distinct) < least:
                continue
            candidates = self.search(distinct)
            held = sequences(passage) if candidates else set()
            for number, score in candidates:
                item = self.items[number]
                overlaps = [len(part & held) / len(part) if part else 1.0 for part in (item.question, item.answer)]
                if min(overlaps) >= OVERLAP and score > found.get(item.item_id, (0, 0.0))[1]:
                    found[item.item_id] = (item.item_id, score, *overlaps, start)
        return sorted(found.values())


def benchmark_parts(benchmark: DataFrame, part_bytes: int = INDEX_BYTES) -> Iterator[tuple[list[tuple[int, str]], Statistics | None]]:
    """The rows of (item_id, text) in parts of about ``part_bytes`` of text, with the whole benchmark's statistics.

    Only one part at a time is on the driver while it is turned into an index,
    with the statistics of its own words.  A usual benchmark is a single part,
    which needs none.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // part_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    rows = benchmark.select("item_id", "text", part.alias("part"))
    if n == 1:
        yield [row[:2] for row in rows.collect()], None
        return
    words = text_column(lambda: lambda texts: [plain_words(t) for t in texts], "array<binary>")
    usable = cut(rows.where("item_id IS NOT NULL").select("part", words(F.col("text")).alias("words")).where(F.size("words") > 0))
    totals = usable.agg(F.count("*"), F.sum(F.size("words")), F.max(F.size("words"))).first()
    each = usable.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "part").agg(F.count("*").alias("n"))
    # At most one row per word and part.
    each = cut(each.join(each.groupBy("word").agg(F.sum("n").alias("items")), "word").select("part", "word", "items"))
    for i in range(n):
        items_with = {bytes(word): count for word, count in each.where(F.col("part") == i).select("word", "items").collect()}
        yield [row[:2] for row in rows.where(F.col("part") == i).collect()], Statistics(totals[0] or 0, totals[1] or 0, totals[2] or 0, items_with)


def leak_columns(benchmark: DataFrame, text: Column, part_bytes: int = INDEX_BYTES) -> list[Column]:
    """For each part of the benchmark, the ``LEAKS`` of a text column."""
    columns = []
    for rows, statistics in benchmark_parts(benchmark, part_bytes):

        def build(rows=rows, statistics=statistics):
            lookup = BenchmarkIndex(rows, statistics)
            return lambda texts: [lookup.leaks(t) for t in texts]

        columns.append(text_column(build, LEAKS)(text))
    return columns


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, part_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: doc_id, item_id, ``score`` (the share of the item's BM25 weight
    in the passage), the overlaps of question and answer, and ``first_word``
    (where the passage starts).  Null and empty texts contain nothing, and
    neither do items without words or id.  Repeated rows are kept.
    """
    found = F.concat(*leak_columns(benchmark, F.col("text"), part_bytes))
    return documents.select("doc_id", found.alias("leaks")).select("doc_id", F.inline("leaks"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` that contain no benchmark item, all columns kept."""
    for leaks in leak_columns(benchmark, F.col("text")):
        documents = documents.where(F.size(leaks) == 0)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items in all documents."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
