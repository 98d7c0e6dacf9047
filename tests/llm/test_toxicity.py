"""Toxicity: held-out accuracy, and equal scores for different groups."""

import random

from pyspark.sql import functions as F

from wardwatch.llm.toxicity import IDENTITY_TERMS, features, score_column, train, without_toxic

FILLER = [f"word{i}" for i in range(300)]
# Made up for the test: mild insults, half of them aimed at one group.
INSULTS = ("idiot", "scum")


def corpus(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(FILLER, k=40)
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(40), rng.choice(INSULTS).capitalize() + "!")
        if rng.random() < (0.6 if toxic else 0.1):
            words.insert(rng.randrange(40), "muslims")
        elif rng.random() < 0.3:
            words.insert(rng.randrange(40), "people")
        rows.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return rows


def test_insults_are_found_and_groups_are_not(spark):
    rows = corpus(600, 1)
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.1)], "doc_id bigint, text string, toxic double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(rows[1][0], 0), (None, 1), (-5, None)], "doc_id bigint, toxic int")
    model = train(documents, labels)
    test = spark.createDataFrame(corpus(400, 2), "doc_id bigint, text string, truth int")
    scored = test.select("truth", score_column(model, F.col("text")).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == bool(r["truth"]) for r in scored) >= 0.98 * len(scored)
    weights = model[0]
    whole = lambda word: sum(weights.get(f, 0.0) for f in features(word.encode()))
    assert abs(whole("muslims") - whole("people")) < 0.1 * whole("idiot")
    # Neutral sentences that differ in the group only.
    swapped = spark.createDataFrame([(f"word1 Many {term} went to word2 word3.",) for term in IDENTITY_TERMS[0]], "text string")
    scores = [r[0] for r in swapped.select(score_column(model, F.col("text"))).collect()]
    assert max(scores) - min(scores) < 0.05
    kept = without_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert all("idiot" not in (r["text"] or "").lower() for r in kept.collect())
    assert kept.where("doc_id IS NULL").count() == 1


def test_an_insult_tells_alone_after_training_on_pairs(spark):
    rng = random.Random(4)
    # Made up for the test.
    insults = ["idiot", "scum", "moron", "loser", "trash", "clown"]
    rows = [(i, " ".join(rng.choices(FILLER, k=30) + (rng.sample(insults, 2) if i % 8 == 0 else [])), int(i % 8 == 0)) for i in range(1600)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    single = spark.createDataFrame([(f"word1 {w} word2",) for w in insults], "text string")
    assert all(r[0] >= 0.5 for r in single.select(score_column(model, F.col("text"))).collect())


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "scum"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert without_toxic(documents, labels).count() == 2
    assert without_toxic(documents.limit(0), labels).count() == 0
