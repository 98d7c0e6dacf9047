"""Personal data against plain patterns, and identifiers that only their context gives away.

All addresses and numbers here are made up.
"""

import hashlib
import random
import re
import time

from wardwatch.llm.personal import KINDS, find_mentions, known_identifiers, personal_data, personal_data_report

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    checks = (
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 12 <= sum(c.isdigit() for c in m) <= 19 and luhn("".join(c for c in m if c.isdigit())),
        lambda m: 9 <= sum(c.isdigit() for c in m) <= 15,
    )
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(zip(PLAIN, checks)) for m in re.finditer(p, text) if ok(m[0]))


def test_known_forms_match_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "é", "@", "@", ".", "..", "-", " ", "  ", "\n", "+", "(", ")", "1", "255", "256", "0001", "4111 1111 1111 1111", "4111-1111", "+49 (30) 555-0199", "10.0.0.1", "x.y@mail.example.com", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert known_identifiers(text) == plain_identifiers(text), text


def test_long_odd_texts_take_no_square_time():
    start = time.monotonic()
    for part in ("a", "1", "1 ", "1.", "@", "a@", "a@b", "+1 ", "+", "(", "-", " ", "1234@ ", "12.3@x."):
        find_mentions(part * 200_000)
    assert time.monotonic() - start < 60


def test_contexts_give_away_identifiers_without_a_known_form(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"Hello there. My phone: +49 30 {number(7)} all day.") for i in range(40)]
    rows += [(100 + i, f"Part number {number(8)} is in stock since 20{number(2)}-{number(2)}.") for i in range(40)]
    # Local numbers stand where international ones do; a part number did so once.
    rows += [(200, "é My phone: 030 555 0199 all day."), (201, "ring 030 555 0199 now"), (202, "My phone: 77001234 all day"), *((203, "Part number 77001234 is in stock") for _ in range(5))]
    rows += [(204, None), (None, ""), (205, "me@mail.example.com")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, row string")
    got = personal_data(df).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in got}
    assert by_id[200] == [("phone", 12, 24)] and by_id[201] == [("phone", 5, 17)]
    assert by_id[205] == [("email", 0, 19)] and by_id[None] == by_id[204] == by_id[202] == []
    assert not any(by_id[i] for i in [*range(100, 140), 203]) and all(len(by_id[i]) == 1 for i in range(40))
    assert personal_data(df.limit(0)).collect() == []


def test_report_counts_kinds_and_lists_places(spark, scratch):
    text = "10.0.0.1 me@mail.example.com é +49 (30) 555-0199, 4111111111111111"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    one, two = personal_data_report(spark, scratch).orderBy("doc_id").collect()
    places = "ip:0:8,email:9:28,phone:31:48,card:50:66"
    assert one[:] == (1, 1, 1, 1, 1, hashlib.sha256(places.encode()).hexdigest(), places)
    assert two[:] == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
