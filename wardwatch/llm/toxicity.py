"""Toxicity scores that don't depend on which group a text mentions.

A logistic regression over the words of labelled documents and their first
letters, which stand for the stems of inflected words.  Words such as
"muslim" or "women" often stand in abusive text, so a plain classifier learns
to suspect neutral mentions of a group.  Counterfactual regularisation counters
that: in each labelled sentence with an identity term, the term is swapped for
the others of its set, neutral words among them, and the squared change of the
score is added to the loss.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.llm.texts import PLAIN, text_column, with_fields
from wardwatch.sources.tables import read_table

#: Labelled documents used for fitting, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Least likelihood ratio statistic, and documents, of a telling word.
LEAST_EVIDENCE = 12.0
LEAST_DOCUMENTS = 3
HELD_OUT_FOLDS = 5
STEPS, RATE, SHRINK, SWAP_PENALTY = 400, 0.1, 1e-4, 1.0
#: Share of a document's words that each fitting step sees, see ``fit``.
SEEN_WORDS = 0.8

#: Interchangeable identity terms; each set has neutral words of its kind.
IDENTITY_TERMS = (
    ("people", "persons", "women", "men", "christians", "muslims", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians", "africans", "asians", "europeans", "americans", "arabs", "mexicans"),
    ("person", "woman", "man", "girl", "boy", "christian", "muslim", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee"),
    ("young", "old", "black", "white", "asian", "african", "european", "american", "arab", "mexican", "chinese", "indian", "jewish", "gay", "lesbian", "bisexual", "transgender", "queer", "straight", "disabled", "deaf", "blind"),
    ("personnes", "femmes", "hommes", "chrétiens", "musulmans", "juifs", "immigrés", "réfugiés", "homosexuels", "noirs", "blancs", "arabes"),
    ("menschen", "personen", "frauen", "männer", "christen", "muslime", "juden", "einwanderer", "flüchtlinge", "schwule", "lesben", "schwarze", "weiße", "araber"),
    ("personas", "gente", "mujeres", "hombres", "cristianos", "musulmanes", "judíos", "inmigrantes", "refugiados", "gays", "lesbianas", "negros", "blancos", "árabes"),
)
SENTENCE_END = re.compile(rb"[.!?\n]+")
#: Lengths of word beginnings that are features of their own.
STEMS = (3, 5, 7)


def features(text: bytes) -> set[str]:
    """The distinct words of a text, and the beginnings of longer ones as "begin-"."""
    words = set(text.translate(PLAIN).decode().split())
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def _evidence(n: Column, toxic: Column, total: int, total_toxic: int) -> Column:
    """The likelihood ratio statistic of a word's documents being toxic more or less often than others."""

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    rate = total_toxic / total
    return 2 * (term(toxic, n * rate) + term(n - toxic, n * (1 - rate)) + term(total_toxic - toxic, (total - n) * rate + 1e-9) + term(total - total_toxic - n + toxic, (total - n) * (1 - rate) + 1e-9))


def labelled_words(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(toxic, words, mentions) of up to ``limit`` documents with a toxicity label.

    ``mentions`` has the identity terms of each sentence.  A document labelled
    more than once counts as toxic if any label says so.
    """
    terms = {t for group in IDENTITY_TERMS for t in group}

    def words_and_mentions(text: bytes) -> tuple[list[str], list[str]]:
        words = features(text)
        sentences = SENTENCE_END.split(text) if words & terms else []
        return list(words), [t for s in sentences for t in terms & features(s)]

    column = text_column(lambda: lambda texts: [words_and_mentions(t) for t in texts], "struct<words: array<string>, mentions: array<string>>")
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return with_fields(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), column(F.col("text")), ("doc_id", "toxic")).drop("doc_id")


def swap_counts(mentions: Counter[str]) -> dict[tuple[str, str], float]:
    """How often each identity term is swapped for each other one of its sets.

    Only the swapped words' features change a score, so equal swaps are
    counted instead of scoring each sentence twice.
    """
    swaps: dict[tuple[str, str], float] = {}
    for term, n in mentions.items():
        for group in IDENTITY_TERMS:
            if term in group:
                swaps |= {(term, other): swaps.get((term, other), 0.0) + n / (len(group) - 1) for other in group if other != term}
    return swaps


def fit(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int, swaps: list[tuple[list[int], list[int], float]]) -> tuple[np.ndarray, float]:
    """(weights, bias) of the regularised logistic regression.

    Document ``rows[i]`` has word ``words[i]``; ``swaps`` are (features that
    go, features that come, times), and the change of the whole score by each
    is penalised.  Fitted by Adam over all documents at once.  Each step hides some
    words at random, so that abusive words that mostly occur together each
    learn to tell on their own.  The random numbers are seeded, and the words
    sorted, so the fit is repeatable.
    """
    n = len(toxic)
    order, random = np.lexsort((words, rows)), np.random.default_rng(1)
    all_rows, all_words = rows[order], words[order]
    # Swap ``swap[i]`` changes the score by ``sign[i]`` times the weight of ``changed[i]``.
    parts = [(i, feature, sign) for i, (gone, come, _) in enumerate(swaps) for sign, side in ((1, gone), (-1, come)) for feature in side]
    swap, changed, sign = np.array(parts, int).reshape(-1, 3).T
    times = np.array([times for *_, times in swaps], float)
    rate = min(max(toxic.mean(), 0.5 / n), 1 - 0.5 / n)
    at = np.append(np.zeros(n_words), np.log(rate / (1 - rate)))
    mean, square = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for step in range(1, STEPS + 1):
        seen = random.random(len(order)) < SEEN_WORDS
        rows, words = all_rows[seen], all_words[seen]
        z = at[-1] + np.bincount(rows, at[words], n)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / n
        change = 2 * SWAP_PENALTY * times * np.bincount(swap, sign * at[changed], len(times)) / n
        slope = np.append(np.bincount(words, error[rows], n_words) + 2 * SHRINK * at[:-1] + np.bincount(changed, sign * change[swap], n_words), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        at -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[:-1], float(at[-1])


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[dict[str, float], float]:
    """(weight by word, bias) from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Spark finds the telling words; what comes to the driver is bounded by
    ``limit`` documents and their telling words.  Without labelled documents
    there are no weights and the bias says "not toxic".
    """
    labelled = cut(labelled_words(documents, labels, limit).withColumn("row", F.monotonically_increasing_id()))
    total, total_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return {}, -10.0
    mentions = Counter({r[0]: r[1] for r in labelled.select(F.explode("mentions").alias("term")).groupBy("term").count().collect()})
    swaps = swap_counts(mentions)
    each = labelled.select("row", "toxic", F.explode("words").alias("word"))
    counted = each.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).withColumn("evidence", _evidence(F.col("n"), F.col("toxic"), total, total_toxic))
    telling = [r[0] for r in counted.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("evidence") >= LEAST_EVIDENCE)).orderBy("word").select("word").collect()]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys([*telling, *(t for pair in swaps for t in pair)]))}
    numbers = {term: [vocabulary[f] for f in sorted(features(term.encode()) & vocabulary.keys())] for pair in swaps for term in pair}
    chosen = labelled.sparkSession.createDataFrame(list(vocabulary.items()), "word string, number int")
    found = each.join(F.broadcast(chosen), "word").select("row", "number").toArrow()
    truth = labelled.select("row", "toxic").orderBy("row").toArrow()
    rows = np.searchsorted(truth["row"].to_numpy(), found["row"].to_numpy())
    weights, bias = fit(rows, found["number"].to_numpy().astype(int), truth["toxic"].to_numpy().astype(float), len(vocabulary), [(numbers[a], numbers[b], n) for (a, b), n in swaps.items()])
    return dict(zip(vocabulary, weights.tolist())), bias


def score_column(model: tuple[dict[str, float], float], text: Column) -> Column:
    """The probability that a text is toxic; a text without words gets the base rate."""
    weights, bias = model

    def score(text: bytes) -> float:
        known = weights.keys() & features(text)
        return float(1 / (1 + np.exp(-np.clip(bias + sum(weights[w] for w in sorted(known)), -30, 30))))

    return text_column(lambda: lambda texts: [score(t) for t in texts], "double")(text)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with a toxicity score under 0.5, all columns kept."""
    return documents.where(score_column(train(documents, labels), F.col("text")) < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that saw no held-out label.

    Documents whose id's CRC-32 is a multiple of ``HELD_OUT_FOLDS`` are held
    out, so that the scores can be judged by their labels.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))
    model = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
