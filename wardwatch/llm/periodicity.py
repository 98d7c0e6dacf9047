"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a longest stretch of words with a smallest period q, at least
``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long.  The words of a text
are compressed by Re-Pair: the most frequent pairs of neighbours become new
symbols until no pair repeats, and what remains is joined by neighbours until
one symbol derives the text.  Each run crosses the boundary between the two
parts of the smallest symbol that derives all of it.  So every symbol is
searched once, for runs across its own boundary, and what it holds is
translated to all places where it stands.  Stretches that a symbol's ends cut
short lie within longer ones of their period and are merged into them.

Texts are compressed many at a time: their words are numbered apart, so no
symbol spans or is shared by two texts.  Stretches of words are compared by
two 31-bit polynomial hashes.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.texts import text_column, with_fields

LEAST_REPEATS = 4
LEAST_WORDS = 6
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 747796405)

PERIODICITY = """struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"""


class Places(NamedTuple):
    """Where symbols stand: ``symbol[i]`` at word ``at[i]``, its left part ``left[i]`` of ``size[i]`` words."""

    symbol: np.ndarray
    at: np.ndarray
    left: np.ndarray
    size: np.ndarray


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each key, count of each number)."""
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return number, counts


def _apart(rank: np.ndarray, where: np.ndarray) -> np.ndarray:
    """The boundaries of ``where`` that outrank their neighbours; in a row of equals, every other one.

    ``rank`` has one more entry than the last boundary, and 0 where none is.
    """
    new = np.append(True, (np.diff(where) > 1) | (rank[where[1:]] != rank[where[:-1]]))
    first = where[np.maximum.accumulate(np.where(new, np.arange(len(where)), 0))]
    beaten = (first > 0) & (rank[first - 1] > rank[first])
    return where[((where - first - beaten) % 2 == 0) & (where - first >= beaten) & (rank[where + 1] <= rank[where])]


def repair(words: np.ndarray, documents: np.ndarray) -> Places:
    """All places of the symbols that derive each document's words.

    ``documents`` has the document of each word, in order.  A round replaces
    each repeated pair wherever it is more frequent than the pairs that
    overlap it.  A pair found once never repeats later, so only the others are
    looked at again.
    """
    n_symbols = int(words.max(initial=0)) + 1
    scramble = np.random.default_rng(1)
    symbol, at, size = words.copy(), np.arange(len(words)), np.ones(len(words), np.int64)
    live = np.append(documents[1:] == documents[:-1], False)
    done, found = [], []
    while live.any():
        where = np.flatnonzero(live)
        pair, counts = _numbered(symbol[where] * n_symbols + symbol[where + 1])
        repeated = counts[pair] > 1
        live[where[~repeated]] = False
        where, pair = where[repeated], pair[repeated]
        if not len(where):
            break
        rank = np.zeros(len(symbol) + 1, np.int64)
        rank[where] = counts[pair] * len(counts) + scramble.permutation(len(counts))[pair]
        number = np.zeros(len(symbol), np.int64)
        number[where] = pair
        chosen = _apart(rank, where)
        chosen = chosen[np.bincount(number[chosen], minlength=len(counts))[number[chosen]] > 1]
        if not len(chosen):
            break
        new, counts = _numbered(number[chosen])
        left = size[chosen].copy()
        symbol[chosen] = n_symbols + new
        size[chosen] += size[chosen + 1]
        live[chosen] = live[chosen + 1]
        found.append(Places(symbol[chosen], at[chosen], left, size[chosen]))
        n_symbols += len(counts)
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        idle = kept & ~live & ~np.append(False, live[:-1])
        done.append((at[idle], size[idle]))
        kept &= ~idle
        symbol, at, size, live = symbol[kept], at[kept], size[kept], live[kept]
    at, size = (np.concatenate(parts) for parts in zip(*done, (at, size)))
    order = np.argsort(at)
    at, size = at[order], size[order]
    while len(at):
        # Neighbours join two by two within each document.
        document = documents[at]
        first = np.flatnonzero(np.append(True, document[1:] != document[:-1]))
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        odd = np.flatnonzero(place % 2)
        if not len(odd):
            break
        found.append(Places(n_symbols + np.arange(len(odd)), at[odd - 1], size[odd - 1], size[odd - 1] + size[odd]))
        n_symbols += len(odd)
        size[odd - 1] += size[odd]
        at, size = np.delete(at, odd), np.delete(size, odd)
    return Places(*map(np.concatenate, zip(*found))) if found else Places(*np.zeros((4, 0), np.int64))


@cache
def _powers(length: int) -> tuple[np.ndarray, ...]:
    """The powers of both bases up to ``length``, a power of two."""
    tables = []
    for base, prime in zip(BASES, PRIMES):
        powers = np.array([1], np.int64)
        while len(powers) < length:
            powers = np.concatenate((powers, powers * pow(base, len(powers), prime) % prime))
        tables.append(powers)
    return tuple(tables)


class Stretches:
    """Compares stretches of words of any length in constant time."""

    def __init__(self, words: np.ndarray):
        self.powers = _powers(1 << len(words).bit_length())
        self.sums = [np.append(0, np.cumsum((words + 1) * power[: len(words)] % prime) % prime) for power, prime in zip(self.powers, PRIMES)]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b``, where a <= b."""
        same = np.ones(len(a), bool)
        for sums, power, prime in zip(self.sums, self.powers, PRIMES):
            same &= (sums[a + length] - sums[a]) * power[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words, up to ``most``, are equal from ``a`` and ``b`` on, or before them."""
        least, most = np.zeros_like(most), most.copy()
        while (least < most).any():
            middle = (least + most + 1) // 2
            back = 0 if forward else middle
            same = self.equal(a - back, b - back, middle)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least


def _partners(pairs: np.ndarray, at: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``at``, distance) of equal word pairs up to ``most`` words after each of ``at``."""
    n = len(pairs) + 1
    keys = np.sort(pairs * n + np.arange(len(pairs)))
    low = np.searchsorted(keys, pairs[at] * n + at, "right")
    counts = np.maximum(np.searchsorted(keys, pairs[at] * n + at + most, "right") - low, 0)
    index = np.repeat(np.arange(len(at)), counts)
    nth = np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)
    return index, keys[low[index] + nth] % n - at[index]


def _crossing(words: np.ndarray, pairs: np.ndarray, symbols: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(index into ``symbols``, start, end, period) of the runs across each symbol's boundary.

    Two or more periods of a run lie on one side of the boundary, so the word
    pair there recurs one period further on that side.
    """
    stretches = Stretches(words)
    start, middle, end = symbols.at, symbols.at + symbols.left, symbols.at + symbols.size
    results = []
    for right in (True, False):
        room = end - middle if right else middle - start
        most = np.minimum(room // 2, symbols.size // LEAST_REPEATS)
        if right:
            index, period = _partners(pairs, middle - 1, most)
        else:
            mirrored = len(pairs) - middle
            index, period = _partners(pairs[::-1], mirrored, most)
        begin = middle[index] if right else middle[index] - 2 * period
        twice = stretches.equal(begin, begin + period, period)
        index, period, begin = index[twice], period[twice], begin[twice]
        last = begin + 2 * period
        last = last + stretches.common(begin + period, last, end[index] - last, True)
        begin = begin - stretches.common(begin, begin + period, begin - start[index], False)
        long = last - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        results.append((index[long], begin[long], last[long], period[long]))
    return tuple(map(np.concatenate, zip(*results)))


def _smallest_periods(group: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Indices that keep the smallest period of each equal (group, start, end)."""
    order = np.lexsort((period, end, start, group))
    new = np.ones(len(order), bool)
    for values in (group[order], start[order], end[order]):
        new[1:] &= values[1:] == values[:-1]
    new[1:] = ~new[1:]
    return order[new]


def periodic_runs(words: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start, then period.

    ``words`` numbers the words of all documents, in which no two documents
    share a number; ``documents`` has the document of each word, in order.
    """
    places = repair(words, documents)
    pairs, counts = _numbered(words[:-1] * (int(words.max(initial=0)) + 1) + words[1:])
    # A boundary between words that meet only once lies in no run.
    can_hold = (places.size >= LEAST_WORDS) & (counts[pairs[places.at + places.left - 1]] > 1) if len(places.at) else np.zeros(0, bool)
    places = Places(*(values[can_hold] for values in places))
    order = np.argsort(places.symbol, kind="stable")
    places = Places(*(values[order] for values in places))
    symbols, first, times = np.unique(places.symbol, return_index=True, return_counts=True)
    once = Places(*(values[first] for values in places))
    index, start, end, period = _crossing(words, pairs, once)
    kept = _smallest_periods(index, start, end, period)
    index, start, end, period = index[kept], start[kept], end[kept], period[kept]
    # Translate each find to all places of its symbol.
    find = np.repeat(np.arange(len(index)), times[index])
    nth = np.arange(len(find)) - np.repeat(np.cumsum(times[index]) - times[index], times[index])
    shift = places.at[first[index[find]] + nth] - once.at[index[find]]
    start, end, period = start[find] + shift, end[find] + shift, period[find]
    # Merge: of each period, only the stretches that lie in no longer one stay.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    longest = np.append(True, reach[1:] > reach[:-1])[: len(start)]
    start, end, period = start[longest], end[longest], period[longest]
    kept = _smallest_periods(np.zeros_like(start), start, end, period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_periodicity(texts: list[bytes]) -> list[tuple]:
    """``PERIODICITY`` of each text."""
    split = [text.split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes)
    numbers, offset = [], 0
    for words in split:
        known = {word: offset + i for i, word in enumerate(dict.fromkeys(words))}
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        offset += len(known)
    start, end, period = periodic_runs(np.concatenate(numbers), np.repeat(np.arange(len(split)), sizes)) if offset else np.zeros((3, 0), np.int64)
    bounds = np.searchsorted(start, np.append(0, ends)).tolist()
    results = []
    for words, n_words, first, a, b in zip(split, sizes.tolist(), (ends - sizes).tolist(), bounds, bounds[1:]):
        runs = list(zip((start[a:b] - first).tolist(), (end[a:b] - start[a:b]).tolist(), period[a:b].tolist()))
        if runs:
            repeats = np.zeros(n_words + 1, np.int64)
            np.add.at(repeats, start[a:b] - first + period[a:b], 1)
            np.add.at(repeats, end[a:b] - first, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
        results.append((n_words, runs, b" ".join(words).decode()))
    return results


def periodicity_column(text: Column) -> Column:
    """``PERIODICITY`` of a text column."""
    return text_column(lambda: find_periodicity, PERIODICITY)(text)


def text_periodicity(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of (doc_id, text).

    ``runs`` are ordered by start, then period, with words counted from 0.
    ``collapsed`` has the text's words, joined by blanks, without those that a
    run only repeats after its first period.  Null and blank texts have no
    words, and null and repeated ids keep their rows.
    """
    return with_fields(documents, periodicity_column(F.col("text")))


def periodicity_digests(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and digests of all runs and the collapsed text.

    The most repeated run has the greatest length in periods; of equal ones,
    the first.  Documents without runs have nulls there.
    """
    top = F.expr("""aggregate(slice(runs, 2, size(runs)), runs[0], (best, run) ->
        CASE WHEN run.length * best.period > best.length * run.period THEN run ELSE best END)""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = text_periodicity(documents).withColumn("top", F.when(F.size("runs") > 0, top))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
