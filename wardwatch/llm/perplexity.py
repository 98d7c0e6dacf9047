"""Quality by a language model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing.
Its highest order is whole words, each with the blank that ends it, after the
two characters before them.  Below it are the n-grams of up to ``ORDER``
characters over an alphabet of ``LETTERS`` classes, which spell the words that
the trusted texts lack:

    p(word | history) = (n - D) / N + weight * p(its characters)

Fluent text in a trusted language has a low perplexity; tables, symbol noise
and words that only look right have a higher one.  Documents are rejected above
a quantile of the perplexity that trusted documents of their language have.
One in ``HELD_OUT`` trusted texts is kept out of the model to set that limit,
since a model finds the texts it was trained on too easy.

The vocabulary grows with the trusted text, so it is sharded by word and joined
with the documents' words.  Two parts of the model have a fixed bound and are
broadcast: the n-grams and histories of characters (at most ``LETTERS ** ORDER``, 21 MB) and
the ``FREQUENT`` most frequent words (32 MB).  They settle most words where the
text is read, so that little is left to store and shuffle.  A filter of the other words keeps
those that no trusted text has out of the join; when it fills up, more words
take part in the join, with the same result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.llm.texts import bound_batches, slices, text_column
from wardwatch.session import remove_folder, run_dir
from wardwatch.sinks.tables import write_and_read
from wardwatch.sources.tables import read_table

ORDER = 4
LETTERS = 48
#: Bytes of text after which a task hands on its 32-bit counts.
COUNTED = 1 << 31
#: So many of the most frequent words are broadcast at most.
FREQUENT = 2_000_000
#: Bits of the filter of all other words.
FILTER_BITS = 1 << 27
#: Ids and texts up to this number are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
HELD_OUT = 4
QUANTILE = 0.995
#: Three standard errors of a text's mean, for characters that vary by 2.5 bits.
SHORT_TEXT_BITS = 7.5
LEAST_TRUSTED = 50
#: Savings are summed as whole numbers of this part of a bit, so their order doesn't matter.
STEPS = 4096
#: Sixteenths of a bit that a rare word can save at most; no limit on what a word costs.
TIMES = 1 << 24

#: Factors of a word's characters in its hash, by their place.
PLACES = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))
#: A word's characters are hashed in stretches of about this length.
HASHED = 1 << 18

NEWLINE = 34
#: Punctuation marks that share a class.
MARKS = {".": 36, ",;:": 37, "!?": 38, "'\"()-": 39, "#*$%&|<>@^~+=/\\_[]{}`": 40}
#: First code point of scripts, up to the next, that share a class.
SCRIPTS = {0x0250: 46, 0x0370: 41, 0x0400: 42, 0x0530: 46, 0x0590: 43, 0x0900: 44, 0x1E00: 46, 0x2E80: 45, 0xD800: 47}


def character_classes() -> np.ndarray:
    """The class of each UTF-16 unit.

    0 blank, 1-26 letters, 27 capitals, 28-32 accented vowels, 33 other
    accented letters, 34 newline, 35 digits, then marks, scripts and the rest.
    """
    classes = np.full(1 << 16, 47, np.uint8)
    starts = [*SCRIPTS, 1 << 16]
    for start, end in zip(starts, starts[1:]):
        classes[start:end] = SCRIPTS[start]
    for code in range(0x0250):
        letter = chr(code)
        base = unicodedata.normalize("NFKD", letter)[0].lower()
        if letter.isupper():
            classes[code] = 27
        elif letter.isalpha():
            classes[code] = ord(base) - 96 if "a" <= letter <= "z" else 28 + "aeiou".find(base) if base in "aeiou" else 33
        elif letter.isdigit():
            classes[code] = 35
        elif letter.isspace():
            classes[code] = NEWLINE if letter == "\n" else 0
    for marks, number in MARKS.items():
        classes[[ord(m) for m in marks]] = number
    return classes


def n_grams(classes: np.ndarray, text: bytes) -> np.ndarray:
    """A number for each character of a text and those before it; newlines stand before its start."""
    units = classes[np.frombuffer(("\n" * (ORDER - 1) + text.decode()).encode("utf-16-le"), "<u2")].astype(np.int32)
    n = len(units) - ORDER + 1
    grams = units[:n]
    for i in range(1, ORDER):
        grams = grams * LETTERS + units[i : i + n]
    return grams


def words(classes: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, histories, starts, n_grams) of a text.

    For each word a hash of it and its history, the number of its history (the
    classes of the two characters before it) and the place of its first
    character; for each character its n-gram.

    A word ends with the next blank or newline, so a second blank in a row is a word of its own.
    """
    grams = n_grams(classes, text)
    units = np.frombuffer(text.decode().encode("utf-16-le"), "<u2")
    last = grams % LETTERS
    ends = np.flatnonzero((last == 0) | (last == NEWLINE)) + 1
    if len(units) and (not len(ends) or ends[-1] < len(units)):
        ends = np.append(ends, len(units))
    starts = np.append(0, ends)[: len(ends)]
    hashes, at = np.empty(len(ends), np.uint64), 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED, "right")))
        first = starts[at:to] - starts[at]
        place = np.arange(ends[to - 1] - starts[at]) - np.repeat(first, ends[at:to] - starts[at:to])
        hashes[at:to] = np.add.reduceat((units[starts[at] : ends[to - 1]] + np.uint64(1)) * PLACES[place % len(PLACES)], first)
        at = to
    histories = np.append(NEWLINE * (LETTERS + 1), grams[starts[1:] - 1] % LETTERS**2)[: len(ends)]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * PLACES[0] + histories.astype(np.uint64) * PLACES[1]
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64), histories, starts, grams


def count_n_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over one text column; each task sends one row per distinct n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts, most = character_classes(), np.zeros(LETTERS**ORDER, np.uint32), 0

        def found() -> pa.RecordBatch:
            gram = np.flatnonzero(counts)
            return pa.RecordBatch.from_pydict({"gram": gram, "n": counts[gram].astype(np.int64)})

        for batch in batches:
            for run in slices(batch.column(0)):
                if most > COUNTED:
                    yield found()
                    counts[:], most = 0, 0
                seen, times = np.unique(np.concatenate([n_grams(classes, t) for t in run]), return_counts=True)
                counts[seen] += times.astype(np.uint32)
                most += sum(map(len, run))
        yield found()

    bound_batches()
    return texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, history, n) over one text column; words are known by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = character_classes()
        for batch in batches:
            found = [words(classes, t)[:2] for run in slices(batch.column(0)) for t in run]
            if found:
                hashes, histories = map(np.concatenate, zip(*found))
                seen, first, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": seen, "history": histories[first].astype(np.int32), "n": times})

    bound_batches()
    return texts.mapInArrow(count, "word bigint, history int, n bigint").groupBy("word", "history").agg(F.sum("n").alias("n"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The doc_ids that labels call good (quality 1) and never bad."""
    return labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")


def only_trusted(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """The ``rows`` with a trusted doc_id."""
    small = trusted.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(trusted) if small else trusted, "doc_id", "left_semi")


def discounts(counts: DataFrame) -> list[float]:
    """What Kneser-Ney takes from n-grams seen once, twice, and more often."""
    ones, twos, threes, fours = map(float, counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
    share = ones / (ones + 2 * twos) if ones else 0.0
    of = lambda i, now, more: min(max(i - (i + 1) * share * more / now, 0.0), float(i)) if now else 0.5 * i
    return [of(1, ones, twos), of(2, twos, threes), of(3, threes, fours)]


def _taken(counts: DataFrame) -> Column:
    """The discount of each row of ``counts``."""
    return F.array(*map(F.lit, discounts(counts)))[(F.least("n", F.lit(3)) - 1).cast("int")]


def probabilities(counts: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each order from 1: (gram, p) of the n-grams seen, and (history, weight) of the order below.

    The highest order uses the counts, the others how many characters were
    seen before an n-gram.
    """
    gram = F.col("gram")
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        orders.append(cut(orders[-1].groupBy((gram % LETTERS**order).alias("gram")).agg(F.count("*").alias("n"))))
    below = counts.sparkSession.createDataFrame([(0, 1 / LETTERS)], "suffix bigint, lower double")
    for order, seen in enumerate(reversed(orders), 1):
        seen = seen.select("gram", F.floor(gram / LETTERS).alias("history"), (gram % LETTERS ** (order - 1)).alias("suffix"), "n", _taken(seen).alias("taken"))
        histories = seen.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("weight"))
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("weight") * F.col("lower")
        grams = cut(seen.join(histories, "history").join(below, "suffix").select("gram", p.alias("p")))
        yield grams, histories.select("history", "weight")
        below = grams.select(gram.alias("suffix"), F.col("p").alias("lower"))


def least_frequent(counts: DataFrame, total: int) -> int:
    """The smallest ``n`` that at most ``FREQUENT`` rows of ``counts`` reach; ``total`` is the sum of all."""
    least = total // FREQUENT + 1  # more rows than FREQUENT would exceed the total
    rows = dict(counts.groupBy(F.least("n", F.lit(least)).alias("n")).agg(F.count("*")).collect())
    reached = rows.get(least, 0)
    while least > 1 and reached + rows.get(least - 1, 0) <= FREQUENT:
        least -= 1
        reached += rows.get(least, 0)
    return least


def _arrays(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both columns of a table of bounded size."""
    rows = values.toArrow()
    return rows[0].to_numpy(), rows[1].to_numpy()


def train_characters(texts: DataFrame) -> np.ndarray:
    """Bits that each n-gram's last character costs, from one text column.

    N-grams never seen get the probability of the order below times their
    history's weight.  Without any text all characters cost the same.
    """
    table = np.full(1, 1 / LETTERS, np.float32)
    for order, (grams, histories) in enumerate(probabilities(cut(count_n_grams(texts))), 1):
        weights = np.ones(LETTERS ** (order - 1), np.float32)
        history, weight = _arrays(histories)
        weights[history] = weight
        table = np.repeat(weights, LETTERS) * np.tile(table, LETTERS)
        gram, p = _arrays(grams)
        table[gram] = p
    return -np.log2(np.maximum(table, np.float32(1e-9)))


@dataclass
class Model:
    """A trained model; ``rare`` has the words (word, p) that aren't among the ``frequent`` ones."""

    characters: np.ndarray
    weights: np.ndarray
    frequent: tuple[np.ndarray, np.ndarray]
    rare: DataFrame
    rare_filter: np.ndarray


def train(texts: DataFrame, folder: str) -> Model:
    """The model of one text column; its words lie in ``folder``."""
    counts = write_and_read(count_words(texts), f"{folder}/words")
    counts = counts.withColumn("taken", _taken(counts))
    histories = cut(counts.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("weight")))
    weights = np.ones(LETTERS**2)
    history, weight = _arrays(histories.select("history", F.greatest("weight", 1 / (F.col("total") + 1))))
    weights[history] = weight
    total = histories.agg(F.sum("total")).first()[0] or 0
    p = (F.col("n") - F.col("taken")) / F.col("total")
    known = counts.join(F.broadcast(histories), "history").select("word", p.alias("p"), (F.col("n") >= least_frequent(counts, total)).alias("frequent"))
    frequent, p = _arrays(known.where("frequent").select("word", "p"))
    order = np.argsort(frequent)
    rare = known.where("NOT frequent").select("word", "p")
    place = F.pmod("word", F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(word, {FILTER_BITS}) % 64 AS INT))")
    at, bits = _arrays(rare.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(bit).alias("bits")))
    rare_filter = np.zeros(FILTER_BITS // 64, np.int64)
    rare_filter[at] = bits
    return Model(train_characters(texts), weights, (frequent[order], p[order]), rare, rare_filter)


def score_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """What a text costs if the model has none of its rare words, and those that it may have.

    A struct of ``cost`` in bits (null if empty), ``chars``, and two arrays of
    equal length: ``words``, and for each the sixteenths of a bit to spell it
    after its history, plus ``TIMES`` for each time that it occurs (``asked``).
    """
    shared = spark.sparkContext.broadcast((model.characters, model.weights, *model.frequent, model.rare_filter))

    def build():
        classes, (characters, weights, frequent, p, rare_filter) = character_classes(), shared.value

        def score(text: bytes) -> tuple:
            if not text:
                return None, 0, [], []
            found, histories, starts, grams = words(classes, text)
            spelled = np.add.reduceat(characters[grams], starts, dtype=np.float64) - np.log2(weights[histories])
            spelled = np.rint(spelled * 16) / 16
            cost = spelled.copy()
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                hit = frequent[at] == found
                cost[hit] = -np.log2(p[at[hit]] + np.exp2(-spelled[hit]))
            else:
                hit = np.zeros(len(found), bool)
            place = found % (len(rare_filter) * 64)
            maybe = ~hit & (rare_filter[place >> 6] >> (place & 63) & 1 == 1)
            pairs = np.rec.fromarrays([found[maybe], np.minimum(spelled[maybe] * 16, TIMES - 1).astype(np.int64)], names="word,spelled")
            pairs, times = np.unique(pairs, return_counts=True)
            return float(cost.sum()), len(grams), pairs["word"], pairs["spelled"] + times * TIMES

        return lambda texts: [score(t) for t in texts]

    return text_column(build, "struct<cost: double, chars: bigint, words: array<bigint>, asked: array<bigint>>")(text)


def savings(scored: DataFrame, model: Model) -> DataFrame:
    """(row, saved): the bits by which the rare words that the model has are cheaper than spelled."""
    pairs = scored.select("row", F.explode(F.arrays_zip("words", "asked")).alias("pair")).select("row", F.col("pair.words").alias("word"), "pair.asked")
    spelled, times = F.col("asked") % TIMES / 16, F.floor(F.col("asked") / TIMES)
    saved = F.log2(F.col("p") + F.pow(F.lit(2.0), -spelled)) + spelled
    return pairs.join(model.rare, "word").groupBy("row").agg((F.sum(F.round(saved * STEPS).cast("long") * times) / STEPS).alias("saved"))


def with_limits(scored: DataFrame, known: DataFrame) -> DataFrame:
    """``scored`` with ``most``, the surprise its language allows, from the ``known`` good rows (language, surprise).

    A language with under ``LEAST_TRUSTED`` known rows gets the limit over all
    languages; without any known row nothing is rejected.
    """
    limit = F.percentile_approx("surprise", QUANTILE, 10_000).alias("most")
    known = known.where("surprise IS NOT NULL")
    general = known.agg(limit).first()[0]
    limits = known.groupBy("language").agg(F.count("*").alias("n"), limit).where(F.col("n") >= LEAST_TRUSTED).drop("n")
    return scored.join(limits, "language", "left").fillna(float("inf") if general is None else general, "most")


def _key() -> Column:
    """Equal for rows of equal text and language, which are judged alike."""
    return F.xxhash64("text", "lang", F.col("text").isNull()).alias("key")


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, key, bits, chars, surprise, most, kept) of each row of ``documents`` (doc_id, text, lang).

    ``bits`` is the mean per character, ``surprise`` the same less what chance
    can add in a short text.  Both are null for texts without characters, which are kept.
    """
    spark, trusted = documents.sparkSession, cut(trusted_ids(labels))
    held_out = F.crc32("text") % HELD_OUT == 0
    known = only_trusted(documents.select("doc_id", "text"), trusted).where(~held_out).select("text")
    folder = run_dir(spark, "perplexity")
    model = train(known, folder)
    score = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _key(), F.coalesce("lang", F.lit("")).alias("language"), held_out.alias("held_out"), score_column(spark, model, F.col("text")).alias("score"))
    scored = write_and_read(score.select("row", "doc_id", "key", "language", "held_out", "score.*"), f"{folder}/scored")
    bits = (F.col("cost") - F.coalesce("saved", F.lit(0.0))) / F.col("chars")
    scored = scored.drop("words", "asked").join(savings(scored, model), "row", "left").withColumn("bits", bits)
    scored = cut(scored.select("doc_id", "key", "language", "held_out", "bits", "chars", (F.col("bits") - SHORT_TEXT_BITS / F.sqrt("chars")).alias("surprise")))
    remove_folder(spark, folder)
    judged = with_limits(scored, only_trusted(scored.where("held_out"), trusted))
    return judged.withColumn("kept", F.coalesce(F.col("surprise") <= F.col("most"), F.lit(True)))


def perplexities(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and verdict of each row of ``documents`` (doc_id, text, lang).

    Columns: doc_id, ``perplexity`` per character (null without text),
    ``most`` (the highest its language and length allow) and ``kept``.  Texts
    without characters are kept: nothing speaks against them.
    """
    power = lambda bits: F.pow(F.lit(2.0), bits)
    most = F.col("most") + F.col("bits") - F.col("surprise")
    return judge(documents, labels).select("doc_id", power(F.col("bits")).alias("perplexity"), power(most).alias("most"), "kept")


def without_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` whose perplexity their language allows, all columns kept."""
    poor = cut(judge(documents, labels).where("NOT kept").select("key").distinct())
    small = poor.count() <= BROADCAST_IDS
    kept = documents.select(F.struct("*").alias("document"), _key()).join(F.broadcast(poor) if small else poor, "key", "left_anti")
    return kept.select("document.*")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of all documents under a model of the trusted ones."""
    return perplexities(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
