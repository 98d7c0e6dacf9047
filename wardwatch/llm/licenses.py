"""License notices in documents, found by ordered signature rules.

Two layers look at a text's words (lower-cased; runs of ASCII letters, ASCII
digits and non-ASCII characters), joined by single blanks:

* base phrases, counted wherever their words stand consecutively;
* the signature rules of ``license_rules.txt``, one regular expression each.

A rule runs only if its keyword occurs in the text, so most texts meet none.
Detections may overlap: "gnu lesser general public license version 3" also
holds the signatures of the bare LGPL and of "public license".  They are taken
by priority, then length, and one that lies inside a detection already taken
is suppressed.  Work grows in proportion with the text, however often it
repeats a notice.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.texts import plain_words, text_column, with_fields
from wardwatch.sources.tables import read_table

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

FINDINGS = """struct<n_words: bigint,
    base: array<struct<label: string, word: bigint>>,
    detections: array<struct<label: string, priority: int, first_word: bigint, last_word: bigint>>>"""


class Rule(NamedTuple):
    """One signature: ``pattern`` marks ``label`` where ``keyword`` occurs."""

    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern


@cache
def signature_rules() -> list[Rule]:
    """The rules of ``license_rules.txt`` in their order.

    Each line holds a priority, a label, a keyword and the pattern, which is
    matched at whole words.
    """
    rules = []
    for line in files(__package__).joinpath("license_rules.txt").read_text().splitlines():
        if line and not line.startswith("#"):
            priority, label, keyword, pattern = line.split(None, 3)
            rules.append(Rule(int(priority), label, keyword.encode(), re.compile(rf" (?:{pattern})(?= )".encode())))
    return rules


def phrase_places(text: bytes, phrase: bytes) -> list[int]:
    """Offsets in a blank-joined text at which the words of ``phrase`` stand."""
    places, at = [], text.find(phrase)
    while at >= 0:
        places.append(at)
        at = text.find(phrase, at + len(phrase) - 1)
    return places


def without_contained(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """(priority, start, end, label) spans, less those inside one that comes first, by start.

    Higher priority comes first, then the longer span, then the first label.
    What a suppressed span contains is also inside the span that suppresses
    it, so one pass by start suffices: for each priority it remembers how far
    the spans begun so far reach.
    """
    taken, reach = [], {}
    for span in sorted(found, key=lambda s: (s[1], -s[2], -s[0], s[3])):
        priority, _, end, _ = span
        if not any(other >= priority and far >= end for other, far in reach.items()):
            taken.append(span)
        reach[priority] = max(end, reach.get(priority, 0))
    return taken


def find_licenses(text: bytes) -> tuple[int, list, list]:
    """Word count, base phrase places and accepted detections of one text."""
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    places = [(at, label) for phrase, label in BASE_PHRASES.items() for at in phrase_places(joined, b" " + phrase.encode() + b" ")]
    present = {k for k in {r.keyword for r in signature_rules()} if k in joined}
    found = without_contained([(r.priority, m.start(), m.end(), r.label) for r in signature_rules() if r.keyword in present for m in r.pattern.finditer(joined)])
    if not places and not found:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    # The blank before word i is the i-th one.
    word_at = lambda offsets: np.searchsorted(blanks, offsets).tolist()
    base = [(label, word) for (_, label), word in zip(places, word_at([at for at, _ in places]))]
    spans = zip(found, word_at([start for _, start, _, _ in found]), word_at([end for _, _, end, _ in found]))
    return len(words), base, [(label, priority, first, after - 1) for (priority, _, _, label), first, after in spans]


def license_column(text: Column) -> Column:
    """``FINDINGS`` of a text column; null and empty texts have none."""
    return text_column(lambda: lambda texts: [find_licenses(t) for t in texts], FINDINGS)(text)


def license_findings(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, base, detections) for each row of (doc_id, text)."""
    return with_fields(documents, license_column(F.col("text")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What licenses each document names, and how sure that is.

    ``base_labels`` come from the base phrases, whose places ``n_base`` counts
    and ``first_word`` and ``last_word`` delimit; ``labels`` adds those of the
    signature rules.  ``score`` is the highest priority among the detections
    in hundredths, at least 0.3 where a base phrase stands, and 0 without any.
    """
    found = license_findings(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, detections = F.col("base"), F.col("detections")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"), F.array_max(base["word"]).alias("last_word"),
        joined(base["label"]).alias("base_labels"), joined(F.concat(base["label"], detections["label"])).alias("labels"),
        F.greatest(F.coalesce(F.array_max(detections["priority"]) / 100, F.lit(0.0)), F.when(F.size(base) > 0, 0.3).otherwise(0.0)).alias("score"),
    )
