"""The language model: proper probabilities, the smoothing's formula, and verdicts."""

import random
import re
from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pytest

from wardwatch.llm import perplexity
from wardwatch.llm.perplexity import LETTERS, ORDER, character_classes, discounts, n_grams, perplexities, train_characters, without_poor

WORDS = "the river runs past old houses and small gardens where people talk in the evening about rain and bread".split()


def prose(n: int, seed: int, size: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=size)).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="module")
def table(spark):
    return 2.0 ** -train_characters(spark.createDataFrame([(t,) for t in prose(40, 1)], "text string")).astype(float)


def test_probabilities_after_each_history_add_up_to_one(table):
    assert np.allclose(table.reshape(-1, LETTERS).sum(axis=1), 1, atol=1e-4)


def test_the_highest_order_follows_the_formula(spark, table):
    """p(c | abc) = (n - D) / N + (sum of D) / N * p(c | bc), computed by hand for one history."""
    classes = character_classes()
    counts = Counter(g for t in prose(40, 1) for g in n_grams(classes, t.encode()).tolist())
    taken = discounts(spark.createDataFrame(list(counts.items()), "gram bigint, n bigint"))
    d = lambda n: taken[min(n, 3) - 1]
    history = int(n_grams(classes, b"the ")[-1] % LETTERS ** (ORDER - 1))
    seen = {g: n for g, n in counts.items() if g // LETTERS == history}
    total, weight = sum(seen.values()), sum(map(d, seen.values())) / sum(seen.values())
    missing = next(g for g in range(history * LETTERS, (history + 1) * LETTERS) if g not in seen)
    for gram, n in seen.items():
        # An n-gram of the same ending after a history never seen has the lower order's probability.
        unseen = next(h for h in range(LETTERS) if not any(g // LETTERS == h * LETTERS ** (ORDER - 2) + history % LETTERS ** (ORDER - 2) for g in counts))
        lower = table[unseen * LETTERS ** (ORDER - 1) + gram % LETTERS ** (ORDER - 1)]
        assert table[gram] == pytest.approx((n - d(n)) / total + weight * lower, rel=1e-4)
    assert 0 < table[missing] < weight


def words_with_history(text):
    """(classes of the two characters before, word with its blank, place) by plain slicing."""
    classes = character_classes()
    for found in re.finditer(r"[^ \n]*[ \n]|[^ \n]+$", text):
        before = ("\n\n" + text)[found.start() : found.start() + 2]
        yield tuple(int(classes[ord(c)]) for c in before), found[0], found.start()


@pytest.mark.parametrize("frequent, bits", [(1_000_000, 1 << 20), (300, 1 << 20), (20, 1 << 20), (1, 64)])
def test_texts_cost_what_the_formula_says(spark, monkeypatch, frequent, bits):
    """The same costs, whichever words are broadcast and however full the filter of the others is."""
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    monkeypatch.setattr(perplexity, "FILTER_BITS", bits)
    texts = prose(60, 6) + ["two  blanks\n\nand lines ", "Unheard words: xyzzy, rain.", "bread", " ", "rain " * 500, "é 漢字 🌧 rain"]
    known = [t for t in texts[:60] if crc32(t.encode()) % perplexity.HELD_OUT]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id bigint, quality int")
    counts = Counter((h, w) for t in known for h, w, _ in words_with_history(t))
    taken = discounts(spark.createDataFrame([(n,) for n in counts.values()], "n bigint"))
    total, discounted = defaultdict(int), defaultdict(float)
    for (history, _), n in counts.items():
        total[history] += n
        discounted[history] += taken[min(n, 3) - 1]
    characters, classes = train_characters(spark.createDataFrame([(t,) for t in known], "text string")), character_classes()
    got = {r["doc_id"]: r["perplexity"] for r in perplexities(documents, labels).collect()}
    for i, text in enumerate(texts[:-1]):
        spelled, cost = characters[n_grams(classes, text.encode())], 0.0
        for history, word, at in words_with_history(text):
            n, of = counts[history, word], total[history]
            weight = max(discounted[history] / of, 1 / (of + 1)) if of else 1
            p = (n - taken[min(n, 3) - 1]) / of if n else 0
            cost -= log2(p + weight * 2.0 ** -float(spelled[at : at + len(word)].sum()))
        # Spelled costs are rounded to 1/16 bit a word.
        assert log2(got[i]) * len(text) == pytest.approx(cost, abs=0.04 * len(text.split(" ")) + 0.01), text[:40]
    assert got[len(texts) - 1] > 1


@pytest.mark.parametrize("most, broadcast", [(9, 0), (10, 10), (110, 10), (111, 111)])
def test_the_most_frequent_words_are_broadcast_up_to_the_limit(spark, tmp_path, monkeypatch, most, broadcast):
    monkeypatch.setattr(perplexity, "FREQUENT", most)
    # 10 words twice and 101 once; all but the first stand after a digit and a blank.
    text = "0 " + "".join(f"w{i:03d} " * (2 if i < 10 else 1) for i in range(110))
    model = perplexity.train(spark.createDataFrame([(text,)], "text string"), str(tmp_path))
    assert len(model.frequent[0]) == broadcast and model.rare.count() == 111 - broadcast


def test_noise_goes_and_prose_stays(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BROADCAST_IDS", 0)
    good, fresh = prose(80, 2), prose(20, 3)
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100 + i, t, "en") for i, t in enumerate(fresh)]
    rows += [(200, "X%9#" * 80, "en"), (201, None, None), (202, "", "en"), (203, "Rain.", None), (204, "THE | RIVER!! " * 30, "fr"), (None, fresh[0], "en")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, lang string, bits int")
    labels = spark.createDataFrame([(i, 1) for i in range(80)] + [(5, 1), (200, 1), (200, 0), (None, 1), (204, None)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in perplexities(documents, labels).collect()}
    rejected = {i for i, r in got.items() if not r["kept"]}
    assert rejected == {200, 204} and got[201]["perplexity"] is None
    kept = without_poor(documents, labels)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == got.keys() - rejected


def test_without_trusted_text_nothing_goes(spark):
    documents = spark.createDataFrame([(1, "a", "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert without_poor(documents, labels).count() == 1 and perplexities(documents.limit(0), labels).count() == 0


def test_one_word_repeated_many_times_goes(spark):
    rows = [(i, t, "en") for i, t in enumerate(prose(300, 4, 300))] + [(900, "bread " * 900, "en")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id bigint, quality int")
    kept = {r["doc_id"] for r in perplexities(documents, labels).where("kept").collect()}
    assert 900 not in kept and len(kept) >= 295
