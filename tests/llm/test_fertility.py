"""Quality rules: repetition against plain counting, and verdicts on built texts."""

import os
import random
from collections import Counter

import numpy as np

from wardwatch.llm.fertility import REACH, best_reaches, quality_verdicts, repeated_lines, repeated_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def plain_repeated(words: list[int]) -> int:
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_repeated_words_match_plain_counting():
    rng = random.Random(4)
    for n in (0, 4, 5, 6, 12, 80, 400):
        for kinds in (1, 2, 4, 50):
            words = [rng.randrange(kinds) for _ in range(n)]
            assert repeated_words(np.array(words, np.int64)) == plain_repeated(words)


def test_repeated_lines_need_a_word():
    assert repeated_lines(b"a\n\n\na\n \n \nb\na \na") == 2


def test_noise_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(6)
    vocabulary = "the quick brown fox jumps over a lazy dog while seven old friends talk about good weather and long walks near quiet rivers in early spring".split()
    prose = [(i, " ".join(rng.choices(vocabulary, k=150)), "en") for i in range(200)]
    odd = [(900, "".join(rng.choice("ЖҖӁ也%&^~ก") for _ in range(140)).replace("%", " "), "en"), (901, "ab cd ef gh ij " * 40, "en"), (902, None, None), (903, "few words", "en"), (904, "few words", "en")]
    df = spark.createDataFrame([(*r, True) for r in prose + odd], "doc_id bigint, text string, lang string, kept boolean")
    got = {r["doc_id"]: r for r in quality_verdicts(df, TOKENIZERS).collect()}
    assert len(got) == 205
    assert sum(got[i]["kept"] for i in range(200)) >= 198
    assert not got[900]["kept"] and not got[900]["base_failed"]
    assert got[901]["base_failed"] and got[901]["n_repeat_words"] == 200
    assert got[902]["n_words"] == 0 and got[902]["base_failed"] and got[903]["base_failed"]
    assert quality_verdicts(df.limit(0), TOKENIZERS).count() == 0


def test_few_long_documents_are_judged_by_shorter_ones(spark):
    rng = random.Random(7)
    vocabulary = "the quick brown fox jumps over a lazy dog while seven old friends talk about good weather and long walks near quiet rivers in early spring".split()
    prose = lambda size: " ".join(rng.choices(vocabulary, k=size))
    # Table-like noise, made up for the test: most of the longest documents are of this kind.
    noise = lambda size: " ".join(rng.choice("&%$#") * 3 + rng.choice(vocabulary)[:2] for _ in range(size))
    rows = [(i, prose(150), "en") for i in range(100)] + [(200 + i, noise(2000), "en") for i in range(6)] + [(300 + i, prose(2000), "en") for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in quality_verdicts(df, TOKENIZERS).collect()}
    assert not any(got[i]["base_failed"] for i in (*range(200, 206), *range(300, 303)))
    assert not any(got[i]["kept"] for i in range(200, 206)) and all(got[i]["kept"] for i in range(300, 303))
    handful = quality_verdicts(df.where("doc_id >= 200 OR doc_id < 20"), TOKENIZERS)
    assert handful.where("kept").count() == 29


def test_labels_decide_how_far_bands_reach(spark):
    # Poor documents of class 8 lie 1.6 ranges outside, those of class 9 lie 2.6; good ones 0.5 and, once in class 9, 2.1.
    rows = [(i, 8 + i % 2, (1.6, 2.6)[i % 2], 0) for i in range(60)] + [(100 + i, 8 + i % 2, 0.5, 1) for i in range(60)] + [(200, 9, 2.1, 1), (201, 12, 9.0, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, length_class int, excess double, quality int")
    labels = df.select("doc_id", "quality").union(spark.createDataFrame([(0, 1), (None, 1), (100, None)], "doc_id bigint, quality int"))
    reaches = lambda labels: {r[0]: r[1] for r in df.select("length_class", best_reaches(df.drop("quality"), labels).alias("reach")).distinct().collect()}
    assert reaches(labels) == {8: 1.5, 9: 2.5, 12: 1.5}
    assert set(reaches(labels.limit(0)).values()) == {REACH}
