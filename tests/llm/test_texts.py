"""Texts of a column in runs of bounded size."""

import random

import pyarrow as pa
import pytest

from wardwatch.llm import texts


@pytest.mark.parametrize("most", [1, 7, 64, 10**6])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_runs_hold_all_texts_in_order_and_stay_small(monkeypatch, most, kind):
    monkeypatch.setattr(texts, "SLICE_BYTES", most)
    rng = random.Random(1)
    values = [None if rng.random() < 0.1 else "é" * rng.choice([0, 1, 5, 40]) for _ in range(300)]
    runs = list(texts.slices(pa.array(["cut off", None, *values], kind).slice(2)))
    assert [text for run in runs for text in run] == [(v or "").encode() for v in values]
    assert all(len(run) == 1 or sum(map(len, run)) <= most for run in runs)
    assert list(texts.slices(pa.array([], kind))) == []
