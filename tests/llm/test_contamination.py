"""Benchmark leaks: the index against a full scoring, and passages in documents."""

import random

from wardwatch.llm.contamination import RETRIEVED, BenchmarkIndex, benchmark_leaks, without_leaks


def items(n: int, seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    common, rare = ["the", "of", "is", "a"], [f"r{i}" for i in range(400)]
    return [(i, " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(rng.randint(8, 40)))) for i in range(n)]


def test_search_finds_what_full_scoring_finds():
    index = BenchmarkIndex(items(700, 1))
    rng = random.Random(2)
    for least in (0.1, 0.3, RETRIEVED):
        for _ in range(60):
            words = {w.encode() for _, text in rng.sample(items(700, 1), 3) for w in text.split() if rng.random() < 0.8}
            scores = {}
            for word in words:
                for number, share in zip(*index.postings.get(word, ([], []))):
                    scores[number] = scores.get(number, 0) + share
            expected = {number for number, score in scores.items() if score >= least + 1e-6}
            found = dict(index.search(words, least))
            assert expected <= found.keys()
            assert all(abs(found[number] - scores[number]) < 1e-9 and scores[number] >= least - 1e-6 for number in found)


def test_whole_items_are_found_and_shared_words_are_not(spark):
    bench = items(50, 3)
    filler = " ".join(text for _, text in items(40, 99))
    words = bench[7][1].split()
    rows = [(1, filler + " " + bench[7][1].upper().replace(" ", ",\n") + " " + filler), (2, filler), (3, None), (4, bench[9][1]), (4, bench[9][1]), (None, bench[3][1]),
            (5, " ".join(words[: len(words) // 2])), (6, " ".join(sorted(words)))]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame([*bench, (None, "no id at all"), (90, None), (91, "")], "item_id bigint, text string")
    got = sorted((r["doc_id"] or 0, r["item_id"]) for r in benchmark_leaks(documents, benchmark).collect())
    assert got == [(0, 3), (1, 7), (4, 9), (4, 9)]
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6]


def test_a_benchmark_in_parts_gives_the_same_leaks(spark):
    bench, rng = items(120, 4), random.Random(5)
    partly = lambda text: " ".join(w for w in text.split() if rng.random() < 0.93)
    rows = [(i, " ".join(partly(text) for _, text in rng.sample(bench, 4))) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*bench, (None, "r1 r2"), (500, "")], "item_id bigint, text string")
    leaks = lambda **size: sorted(tuple(round(v, 9) for v in r) for r in benchmark_leaks(documents, benchmark, **size).collect())
    size = sum(len(text) for _, text in bench)
    whole = leaks()
    assert len(whole) > 30 and leaks(part_bytes=size // 4) == whole


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_leaks(documents, benchmark).count() == 0 and without_leaks(documents, benchmark).count() == 1
