"""License notices: places of base phrases, rule order and suppression."""

import random
import time

from wardwatch.llm.licenses import find_licenses, license_findings, signature_rules, without_contained


def labels(text: str) -> list[str]:
    return [d[0] for d in find_licenses(text.encode())[2]]


def test_there_are_hundreds_of_rules_and_each_can_fire():
    rules = signature_rules()
    assert len(rules) >= 200
    assert all(not r.pattern.search(b" nothing of the kind here ") for r in rules)


def test_base_phrases_are_counted_at_every_place():
    words, base, _ = find_licenses("CC-BY: cc by\tCC_BY. All rights\n(reserved) é cc, by".encode())
    assert words == 12
    assert sorted(base) == [("cc-by", 0), ("cc-by", 2), ("cc-by", 4), ("cc-by", 10), ("reserved", 6)]


def test_words_break_at_ascii_marks_only():
    assert find_licenses("a’b x1y_z é-è".encode())[0] == 5
    assert find_licenses(b"")[0] == 0


def test_the_more_specific_notice_suppresses_what_it_contains():
    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert labels("the GNU Lesser General Public License version 3") == ["lgpl-3.0"]
    assert labels("SPDX-License-Identifier: GPL-3.0-or-later") == ["gpl-3.0-or-later"]
    assert labels("This work is licensed under the GNU General Public License.") == ["gpl"]
    assert labels("CC BY-SA 4.0, and code under the MIT License") == ["cc-by-sa-4.0", "mit"]


def test_suppression_needs_containment_and_follows_priority():
    spans = [(80, 0, 10, "a"), (90, 2, 8, "b"), (80, 3, 7, "c"), (80, 5, 12, "d"), (80, 0, 10, "a2")]
    assert [s[3] for s in without_contained(spans)] == ["a", "b", "d"]


def test_null_texts_and_other_columns(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "all rights reserved", 4)], "doc_id bigint, text string, n_words int")
    got = sorted(license_findings(df).collect(), key=lambda r: r["doc_id"] or 0)
    assert [(r["doc_id"], r["n_words"], len(r["base"])) for r in got] == [(None, 3, 1), (1, 0, 0), (1, 0, 0)]
    assert license_findings(df.limit(0)).collect() == []


def plain_suppression(found):
    taken = []
    for span in sorted(found, key=lambda s: (-s[0], s[1] - s[2], s[1], s[3])):
        if not any(t[1] <= span[1] and span[2] <= t[2] for t in taken):
            taken.append(span)
    return sorted(taken)


def test_suppression_matches_comparing_all_spans():
    rng = random.Random(1)
    for _ in range(3000):
        spans = {(rng.choice((30, 80, 90)), a, a + rng.randint(1, 8), rng.choice("ab")) for a in rng.choices(range(12), k=rng.randint(0, 12))}
        assert sorted(without_contained(list(spans))) == plain_suppression(spans)


def test_a_text_full_of_notices_takes_seconds():
    start = time.monotonic()
    for notice in ("cc by ", "general public license ", "MIT license "):
        n = 1_000_000 // len(notice)
        n_words, base, found = find_licenses(notice.encode() * n)
        assert n_words == n * len(notice.split()) and (not base or [w for _, w in base] == list(range(0, n_words, len(notice.split()))))
        assert found and all(a <= b < n_words for *_, a, b in found)
    assert time.monotonic() - start < 60
