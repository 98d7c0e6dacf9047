"""Periodic runs against a search over all periods, and what they leave of a text."""

import hashlib
import random
from fractions import Fraction

import pytest

from wardwatch.llm.periodicity import find_periodicity, periodicity_digests, text_periodicity


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, found period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words: list) -> str:
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(rng: random.Random) -> list[list[str]]:
    """Words of few kinds, with nested repetitions cut off anywhere."""
    texts = []
    for _ in range(60):
        words = []
        while len(words) < rng.choice((0, 5, 40, 300)):
            part = [rng.choice("abcdefgh"[: rng.choice((1, 2, 8))]) for _ in range(rng.randint(1, 7))]
            for _ in range(rng.randint(0, 2)):
                part = part * rng.randint(1, 7) + part[: rng.randint(0, len(part))]
            words += part[:200]
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(12))
def test_runs_match_a_search_over_all_periods(seed):
    texts = made_up_texts(random.Random(seed))
    for words, (n, runs, collapsed) in zip(texts, find_periodicity([" ".join(t).encode() for t in texts])):
        assert (n, runs) == (len(words), plain_runs(words))
        assert collapsed == plain_collapsed(words)


def test_long_repetitions_take_no_square_time():
    n = 300_000
    (_, one, collapsed), (_, two, _) = find_periodicity([b"a " * n, b"x " + b"a b c " * n])
    assert one == [(0, n, 1)] and collapsed == "a" and two == [(1, 3 * n, 3)]


def test_digests_of_odd_rows(spark):
    rows = [(1, "a b " * 4 + "c c c c c c c"), (1, None), (None, " \t\n"), (2, "é\x0bé é é é é "), (3, "no run here")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, start string")
    got = {r["runs_sha256"]: r for r in periodicity_digests(df).collect()}
    assert len(got) == 2
    row = got[hashlib.sha256(b"0,8,2\n8,7,1\n").hexdigest()]
    assert Fraction(7, 1) > Fraction(8, 2) and row[:6] == (1, 2, 8, 7, 1, 7000)
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    none = [r for r in periodicity_digests(df).collect() if r["n_runs"] == 0]
    assert len(none) == 4 and all(r[2:6] == (None,) * 4 for r in none)
    assert text_periodicity(df.limit(0)).collect() == []
