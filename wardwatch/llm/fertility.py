"""Quality rules on words, lines and tokenizer statistics.

Base rules look at words and repetition.  The tokenizer rules run a public
vocabulary over each distinct word and measure, per document, characters per
token, the share of byte-fallback tokens and the entropy of its tokens.  Text
a vocabulary was made for lies in a narrow band; symbol noise, wrong encodings
and endless repetition lie outside.  As the bands differ by language and
narrow with length, they are learned from all documents of a language and a
length class: a measure too many quartile ranges outside the middle half
rejects a document.  How many are too many is chosen for each length class by
the fewest wrong verdicts on documents labelled good or poor.  A class with few documents borrows the band of
the next shorter one: longer text varies less, so that band is wide enough,
while a band of longer text would reject good short ones.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.llm.texts import text_column
from wardwatch.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2
#: Quartile ranges that a band may reach beyond the middle half.
REACHES = tuple(i / 4 for i in range(4, 13))
#: Used without labels.
REACH = 2.5
#: A quartile range counts as at least this share of the median.
LEAST_WIDTH = 0.01
#: No band is made from fewer documents.
LEAST_DOCUMENTS = 50
#: A length class with fewer good or poor labels uses the reach of all lengths.
LEAST_LABELS = 20
REMEMBERED = 250_000

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
FIELDS = """struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    n_tokens: bigint, chars_per_token: double, byte_share: double, token_entropy: double>"""


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more.

    ``words`` holds a number for each word.  Windows are first compared by a
    64-bit sum, then those that share one word by word.
    """
    if len(words) <= size:
        return 0
    factors = np.random.default_rng(1).integers(1, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(words) - size + 1
    mixed = (words + 1).astype(np.uint64)
    sums = sum(mixed[i : i + n] * factors[i] for i in range(size))
    order = np.argsort(sums, kind="stable")
    same = sums[order][1:] == sums[order][:-1]
    if not same.any():
        return 0
    shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    windows = words[shared[:, None] + np.arange(size)]
    _, kind, count = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    inside[(shared[count[kind.ravel()] > 1][:, None] + np.arange(size)).ravel()] = True
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class WordPieces:
    """Token ids of words under a vocabulary with byte fallback, each word encoded once."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.pieces: list[bytes] = []

    def learn(self, words: set[bytes]) -> None:
        if len(self.number) > REMEMBERED:
            self.forget()
        new = list(words - self.number.keys())
        for word, ids in zip(new, self.model.encode([w.decode() for w in new], num_threads=1)):
            self.number[word] = len(self.pieces)
            self.pieces.append(np.array(ids, "<u2").tobytes())


def _measure(vocabulary: WordPieces, text: bytes, words: list[bytes]) -> tuple:
    chars = len(text.translate(None, BLANKS).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    numbers = np.fromiter(map(vocabulary.number.__getitem__, words), np.int64, len(words))
    base = (len(words), chars, symbols, repeated_lines(text), repeated_words(numbers))
    pieces = np.frombuffer(b"".join(map(vocabulary.pieces.__getitem__, numbers.tolist())), "<u2")
    if not len(pieces):
        return (*base, 0, None, None, None)
    counts = np.bincount(pieces)
    share = counts[counts > 0] / len(pieces)
    return (*base, len(pieces), chars / len(pieces), float(counts[vocabulary.is_byte[: len(counts)]].sum() / len(pieces)), float(-(share * np.log2(share)).sum()))


def measure_column(text: Column, tokenizer_dir: str) -> Column:
    """``FIELDS`` of a text column; a text without words has null tokenizer measures."""

    def build():
        vocabulary = WordPieces(os.path.join(tokenizer_dir, VOCABULARY))

        def measure(texts: list[bytes]) -> list[tuple]:
            split = [t.split() for t in texts]
            vocabulary.learn({word for words in split for word in words})
            return [_measure(vocabulary, text, words) for text, words in zip(texts, split)]

        return measure

    return text_column(build, FIELDS)(text)


def _middles(measured: DataFrame, *by: str) -> DataFrame:
    """The quartiles of each measure, as ``middle``, by the columns ``by`` and ``length_class``.

    Classes with under ``LEAST_DOCUMENTS`` documents get those of the next
    shorter class that has enough, and are left out if there is none.
    """
    quartiles = measured.groupBy(*by, "length_class").agg(F.count("*").alias("n"), *[F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(m) for m in MEASURES])
    shorter = Window.partitionBy(*by).orderBy("length_class")
    filled = F.last(F.when(F.col("n") >= LEAST_DOCUMENTS, F.struct(*MEASURES)), ignorenulls=True).over(shorter)
    return quartiles.select(*by, "length_class", filled.alias("middle")).where("middle IS NOT NULL")


def _excess(middle: Column) -> Column:
    """Quartile ranges that the farthest measure lies outside its middle half; 0 without any measure."""
    far = [F.lit(0.0)]
    for m in MEASURES:
        low, median, high = (middle[m][i] for i in range(3))
        outside, width = F.greatest(low - F.col(m), F.col(m) - high), F.greatest(high - low, LEAST_WIDTH * median)
        far.append(F.when(outside > 0, F.when(width > 0, outside / width).otherwise(float("inf"))))
    return F.greatest(*far)


def best_reaches(judged: DataFrame, labels: DataFrame) -> Column:
    """The reach for the column ``length_class`` with the fewest wrong verdicts.

    ``judged`` has doc_id, length_class and excess; ``labels`` has doc_id and
    quality (1 good, 0 poor; poor if it has both).  Of equals the widest is taken.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    wrong = [F.count_if(F.col("good") == (F.col("excess") > reach)).alias(f"wrong_{i}") for i, reach in enumerate(REACHES)]
    rows = judged.join(known, "doc_id").groupBy("length_class").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_poor"), *wrong).collect()
    best = lambda rows: min(zip(REACHES, map(sum, zip(*[row[3:] for row in rows]))), key=lambda choice: (choice[1], -choice[0]))[0]
    enough = lambda rows: min(sum(row["n_good"] for row in rows), sum(row["n_poor"] for row in rows)) >= LEAST_LABELS
    default = F.lit(best(rows) if enough(rows) else REACH)
    own = [F.lit(v) for row in rows if enough([row]) for v in (row["length_class"], best([row]))]
    return F.coalesce(F.create_map(*own)[F.col("length_class")], default) if own else default


def quality_verdicts(documents: DataFrame, tokenizer_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Base measures, tokenizer measures and verdict of each row of (doc_id, text, lang).

    ``base_failed``: under ``LEAST_WORDS`` words, or over ``MOST_REPEATED`` of
    them in repeated windows.  ``kept``: not failed, and every tokenizer
    measure inside the band of its language and length class, or of all
    languages where its own has too few documents up to that length.  Without
    any band nothing speaks against a document.  ``labels`` (doc_id, quality)
    set how far bands reach.  Null texts have no words and fail; documents
    without ``lang`` form a group of their own.
    """
    length_class = F.floor(F.log2(F.col("n_tokens") + 1)).cast("int")
    measured = cut(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("language"), measure_column(F.col("text"), tokenizer_dir).alias("fields"))
                            .select("doc_id", "language", "fields.*").withColumn("length_class", length_class))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    sound = measured.where(~failed)
    # A length class is a power of two of a 64-bit number, so these are 64 rows at most, and 64 for each language.
    general = _middles(sound).withColumnRenamed("middle", "general")
    own = _middles(sound, "language").withColumnRenamed("middle", "own")
    placed = measured.join(F.broadcast(own), ["language", "length_class"], "left").join(F.broadcast(general), "length_class", "left")
    judged = cut(placed.withColumn("excess", _excess(F.coalesce("own", "general"))).drop("own", "general"))
    reach = F.lit(REACH) if labels is None else best_reaches(judged.where(~failed), labels)
    inside = F.col("excess") <= reach
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & inside).alias("kept"), "n_tokens", *MEASURES)


def document_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality measures and verdicts of all documents.

    ``tokenizer_dir`` holds the vocabulary; the default is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return quality_verdicts(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], read_table(spark, data_dir, "labels"))
