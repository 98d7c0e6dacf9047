"""Chat transcripts: what is formatted reads back, and the mask holds the assistant's texts."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from wardwatch.llm import chat
from wardwatch.llm.chat import conversation_digests, escape, format_conversations, marked_turns, read_turns, unescape

CONTROL = st.text(st.sampled_from("<|\\>\nai_mend"), max_size=30)


@given(CONTROL)
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(CONTROL, CONTROL), max_size=5))
def test_turns_read_back(turns):
    assert list(read_turns(marked_turns(turns))) == turns


# Chat turns made up for the test, some with the template's control strings.
ROWS = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nhi <\\|"), (1, 0, "user", "a"), (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "x"),
        (None, None, "assistant", "<"), (3, 5, "assistant", ""), (3, 9, "assistant", "b"), *[(4, i, ("user", "assistant")[i % 2], f"turn {i} <|") for i in range(45)]]


def expected() -> dict:
    out = {}
    order = lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", r[3] or "")
    for conv, _, role, text in sorted(ROWS, key=lambda r: tuple(x if x is not None else 0 for x in order(r))):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_digests_match_the_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "PIECE_CHARS", 200)
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id bigint, turn bigint, role string, text string, piece int")
    got = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    assert got.keys() == expected().keys()
    for conv, turns in expected().items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(learned) and row["formatted_chars"] == len(marked_turns(turns))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(df.limit(0)).collect() == []


def test_templates_that_rewrite_history_are_found(spark):
    def without_old_thoughts(turns):
        """A template that drops the text before "=>" from all but the last turn."""
        return "[BOS]" + "".join(f"<{role}>{text if i == len(turns) - 1 else text.split('=>')[-1]}</s>" for i, (role, text) in enumerate(turns))

    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "hmm=>yes"), (1, 2, "user", "q2"), (2, 0, "user", "q"), (2, 1, "assistant", "yes")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in format_conversations(df, without_old_thoughts).collect()}
    assert got[1]["rewrites_history"] and not got[2]["rewrites_history"]
    (span,) = got[2]["loss"]
    assert got[2]["text"][span["start"] :][: span["length"]] == "yes" and got[2]["text"] == "[BOS]<user>q</s><assistant>yes</s>"


def test_late_rewrites_are_found_in_long_conversations(spark):
    def forgetful(turns):
        """A template that drops the first turn's text from 20 turns on."""
        return "".join(f"<{role}>{'' if i == 0 and len(turns) >= 20 else text}" for i, (role, text) in enumerate(turns))

    def numbered(turns):
        return "".join(f"{i}<{role}>{text}" for i, (role, text) in enumerate(turns))

    def plain(turns):
        return "".join(f"<{role}>{text}" for role, text in turns)

    rows = [(n, i, ("user", "assistant")[i % 2], f"turn {i}") for n in (10, 19, 20, 33, 100) for i in range(n)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    rewritten = lambda template: {r["conv_id"] for r in format_conversations(df, template).collect() if r["rewrites_history"] and not r["loss"]}
    assert rewritten(forgetful) == {20, 33, 100} and rewritten(numbered) == {19, 20, 33, 100} and rewritten(plain) == set()
