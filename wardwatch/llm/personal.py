"""Personal data in documents: known forms, and what stands where these stand.

Four kinds of identifiers have a form that a pattern finds: email and IP
addresses, card numbers and international phone numbers.  Others have no fixed
form, such as local phone numbers or mistyped addresses, but stand in the same
contexts.  They are found by bootstrapping:

1. the known identifiers are seeds, and the words around them form lexical
   patterns such as "phone : _";
2. a pattern's confidence in a kind is the share of that kind among the
   distinct identifiers it stands beside;
3. identifier-like words in contexts of high confidence become identifiers of
   that kind, if many of their places have such contexts;
4. these count as seeds in the next round, so their contexts become patterns.

Spark counts and joins patterns and identifiers; nothing of them is collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.llm.texts import text_column
from wardwatch.session import run_dir
from wardwatch.sinks.tables import write_and_read
from wardwatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

ROUNDS = 4
#: Least share of a kind in a pattern's contexts, and in an identifier's.
CONFIDENCE = 0.8
IDENTIFIER_CONFIDENCE = 0.4
#: Distinct identifiers of a kind that a pattern must stand beside.
LEAST_IDENTIFIERS = 5
#: What an identifier-like word of unknown kind counts against a pattern.
UNKNOWN = 0.1
#: Characters of text before and after an identifier that may hold its context.
CONTEXT = 48

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin where a row of digits begins, so long rows are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: A word with a digit or "@", and groups of digits after it.
CANDIDATE = re.compile(r"""(?<![^\s,;"'<>|=])[^\s,;"'<>|=0-9@]*+[0-9@][^\s,;"'<>|=]*+(?: [0-9(][0-9().-]*+)*+""")
AROUND = ".:!?*#$%&-/"
LEAST_DIGITS, LONGEST = 4, 64
TOKEN = re.compile(r"\w+|[^\w\s]")
DIGIT = re.compile(r"\d")

MENTIONS = """struct<known: array<struct<start: int, kind: int, end: int>>,
    mentions: array<struct<kind: int, start: int, end: int, value: string, patterns: array<string>>>>"""


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[max(done, text.rfind(" ", done, at)) : at]
        start = at - len(before) + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _valid_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _valid_card(text: str) -> bool:
    digits = NOT_DIGITS.sub("", text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _valid_phone(text: str) -> bool:
    return 9 <= len(NOT_DIGITS.sub("", text)) <= 15


def known_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers of known form; kinds are numbered as in ``KINDS``.

    Within a kind, matches are the leftmost ones that don't overlap, and those
    that fail the kind's check are dropped.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, IP, _valid_ip), (2, CARD, _valid_card), (3, PHONE, _valid_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of words that look like identifiers."""
    for match in CANDIDATE.finditer(text):
        if match.end() - match.start() > 2 * LONGEST:
            continue
        inner = match[0].lstrip(AROUND)
        start = match.end() - len(inner)
        inner = inner.rstrip(AROUND if "(" in inner else AROUND + ")")
        if len(inner) <= LONGEST and ("@" in inner[1:-1] or len(NOT_DIGITS.sub("", inner)) >= LEAST_DIGITS):
            yield start, start + len(inner)


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: two or three words before it, or one on either side."""
    words = lambda part: TOKEN.findall(DIGIT.sub("0", part.lower()))
    before, after = words(text[max(0, start - CONTEXT) : start])[-3:], words(text[end : end + CONTEXT])[:1]
    around = [before[-2:] + ["_"], before + ["_"], before[-1:] + ["_"] + after]
    return list(dict.fromkeys(" ".join(p) for p in around if len(p) > 2 and any(w.isalpha() for w in p)))


def find_mentions(text: str) -> tuple[list, list]:
    """Known identifiers, and all known and possible ones with their contexts."""
    known = known_identifiers(text)
    mentions = [(kind, start, end) for start, kind, end in known]
    taken, last = iter([*sorted((start, end) for start, _, end in known), (len(text) + 1, 0)]), 0
    after = next(taken)
    for start, end in _candidates(text):
        while after[0] < end:
            last, after = max(last, after[1]), next(taken)
        if last <= start:
            mentions.append((None, start, end))
    return known, [(kind, start, end, text[start:end], contexts(text, start, end)) for kind, start, end in mentions]


def mentions_column(text: Column) -> Column:
    """``MENTIONS`` of a text column."""
    return text_column(lambda: lambda texts: [find_mentions(t.decode()) for t in texts], MENTIONS)(text)


def confident_patterns(beside: DataFrame, identifiers: DataFrame) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that tell a kind.

    ``beside`` has the distinct (pattern, value, kind) of all mentions, the
    kind null where unknown; ``identifiers`` (value, found_kind) are those
    discovered so far.
    """
    kind = F.coalesce("kind", "found_kind")
    of_kind = [F.count_if(kind == k).alias(f"n{k}") for k in range(len(KINDS))]
    counted = beside.join(identifiers, "value", "left").groupBy("pattern").agg(*of_kind, F.count_if(kind.isNull()).alias("unknown"))
    most = F.greatest(*(F.struct(F.col(f"n{k}").alias("n"), F.lit(k).alias("kind")) for k in range(len(KINDS))))
    known = sum(F.col(f"n{k}") for k in range(len(KINDS)))
    confidence = F.col("most.n") / (known + 1 + UNKNOWN * F.col("unknown"))
    return (counted.withColumn("most", most).select("pattern", "most.kind", "most.n", confidence.alias("confidence"))
                   .where((F.col("n") >= LEAST_IDENTIFIERS) & (F.col("confidence") >= CONFIDENCE)).drop("n"))


def discovered_identifiers(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, found_kind) of identifiers that ``mentions`` only show by their context.

    ``mentions`` has one row each: kind (null if unknown), value, patterns.
    """
    spark = mentions.sparkSession
    beside = cut(mentions.select("value", "kind", F.explode("patterns").alias("pattern")).distinct())
    unknown = cut(mentions.where("kind IS NULL").groupBy("value", "patterns").agg(F.count("*").alias("times")))
    total = unknown.groupBy("value").agg(F.sum("times").alias("total"))
    found, size = spark.createDataFrame([], "value string, found_kind int"), 0
    for _ in range(rounds):
        patterns = cut(confident_patterns(beside, found))
        best = F.max(F.struct("confidence", "kind")).alias("best")
        told = (unknown.select("value", "times", "patterns", F.explode("patterns").alias("pattern")).join(patterns, "pattern")
                       .groupBy("value", "patterns", "times").agg(best))
        by_kind = told.groupBy("value", "best.kind").agg(F.sum(F.col("best.confidence") * F.col("times")).alias("weight"))
        likeliest = by_kind.groupBy("value").agg(F.max(F.struct("weight", "kind")).alias("likeliest"))
        found = cut(likeliest.join(total, "value").where(F.col("likeliest.weight") >= IDENTIFIER_CONFIDENCE * F.col("total"))
                             .select("value", F.col("likeliest.kind").alias("found_kind")))
        before, size = size, found.count()
        if size == before:
            break
    return found


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, known, spans) for each row of ``documents`` (doc_id, text).

    ``known`` has the identifiers of known form as (start, kind, end), in code
    points from 0 with the end exclusive, and ``spans`` adds those discovered
    by their contexts; both are ordered by start, then kind.  Kinds are
    numbered as in ``KINDS``.  Null and empty texts have none; null and
    repeated ids keep their rows.
    """
    rows = documents.select("doc_id", mentions_column(F.col("text")).alias("found"), F.monotonically_increasing_id().alias("row")).select("doc_id", "row", "found.*")
    # Written, as the texts are read once only and the row numbers must not change.
    rows = write_and_read(rows, f"{run_dir(documents.sparkSession, 'personal-data')}/mentions")
    mentions = rows.select("row", F.explode("mentions").alias("mention")).select("row", "mention.*")
    discovered = (mentions.where("kind IS NULL").join(discovered_identifiers(mentions), "value")
                          .groupBy("row").agg(F.collect_list(F.struct("start", F.col("found_kind").alias("kind"), "end")).alias("more")))
    spans = F.array_sort(F.concat("known", F.coalesce("more", F.array()))).alias("spans")
    return rows.select("doc_id", "row", "known").join(discovered, "row", "left").select("doc_id", "known", spans)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document has, and where.

    ``n_email`` to ``n_phone`` count identifiers of known form, whose places
    ``base_sha256`` digests; ``spans`` lists all places as kind:start:end.
    """
    found = personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(known, s -> s.kind = {k}))").cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
