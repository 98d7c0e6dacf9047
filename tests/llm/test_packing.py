"""Packing: token ids, cheapest cuts, and pieces that tile documents and sequences."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardwatch.llm.packing import WordEncoder, best_cuts, pack_documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


def test_word_wise_ids_equal_those_of_the_whole_text(tokenizer):
    rng = random.Random(5)
    parts = ["the", "Été", " ", "  ", "\n", "\n\n", "\t", "don't", "x=1;", "12", " ", "日本", "🙂", "<|endoftext|>", "\x1c", " ", "a" * 60, " .", "\r\n"]
    texts = ["", " ", "\n "] + ["".join(rng.choice(parts) + rng.choice(("", " ", " ")) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    encoder = WordEncoder(TOKENIZERS)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def cost(cuts: list[int], penalty: dict[int, float], length: int) -> float:
    sizes = [b - a for a, b in zip([0, *cuts], cuts)]
    assert max(sizes) <= length
    return sum(0 if size & size - 1 == 0 else length - size for size in sizes) + sum(penalty[c] for c in cuts)


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        length = 16
        positions = sorted({*range(8, 60, 8), *rng.sample(range(1, 60), 12), 60})
        penalty = {p: rng.choice((0, 1, 3, 6)) for p in positions}
        best = {0: 0.0}
        for p in positions:
            best[p] = penalty[p] + min(best[q] + (0 if (p - q) & (p - q - 1) == 0 else length - p + q) for q in best if 0 < p - q <= length)
        cuts = best_cuts(positions, [penalty[p] for p in positions], length)
        assert cuts[-1] == 60 and cost(cuts, penalty, length) == best[60]


def test_pieces_hold_every_id_once_and_fill_the_sequences(spark, tokenizer):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(("alpha", "beta", "gamma.", "delta", "it")) for _ in range(n))
    rows = [(i, text(rng.randint(1, 900))) for i in range(120)] + [(500, None), (501, ""), (502, "x" * 30_000), (503, text(20_000)), (None, "no id"), (7, text(30)), (7, text(40))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, length int").coalesce(2)
    pieces = [r.asDict() for r in pack_documents(df, TOKENIZERS).collect()]
    expected = sorted(([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows))
    documents, current = [], None
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        if p["start"] == 0:
            current = []
            documents.append(current)
        assert len(current) == p["start"]
        current += ids
        if p["start"] + p["length"] == p["doc_tokens"]:
            assert len(current) == p["doc_tokens"]
    assert sorted(documents) == expected
    filled = {}
    for p in pieces:
        assert filled.get(p["sequence_id"], 0) == p["offset"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 1024
    padding = sum(1024 - n for n in filled.values() if n & n - 1)
    assert padding < 0.02 * sum(filled.values()) + 2 * 1024
    assert pack_documents(df.limit(0), TOKENIZERS).collect() == []


@pytest.mark.parametrize("blank", [" ", "\n", " \n", "\u3000"])
def test_long_rows_of_blanks_pack_like_any_text(tokenizer, blank):
    encoder, row = WordEncoder(TOKENIZERS), blank * (1_000_000 // len(blank))
    for text in (row, f"a.{row}", f"{row}end", f"one{row} two{row}\nthree  "):
        (ids,) = encoder.encode([text])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_short_sequences(spark):
    df = spark.createDataFrame([(1, "word " * 500), (2, None)], "doc_id bigint, text string")
    for length in (2, 10, 32):
        pieces = pack_documents(df, TOKENIZERS, length).collect()
        assert sum(p["length"] for p in pieces if p["doc_id"] == 1) == pieces[0]["doc_tokens"]
        assert max(p["offset"] + p["length"] for p in pieces) <= length
