"""Training sequences of fixed length, cut where the text can best bear it.

Documents keep their order.  Each task packs the token stream of its
documents: a sequence may end after a document at no cost, after a sentence at
a small one, and inside a sentence at a larger one; every token of padding
costs one.  The cheapest set of cuts is found by dynamic programming.  With
``cost(i)`` for the stream up to cut i, and sequences of at most L tokens,

    cost(i) = penalty(i) + L - i + min(cost(j) + j for cuts j in [i - L, i)),

and a monotone queue keeps that minimum as the window moves, so the work is
linear in the number of possible cuts.  A sequence whose length is a power of
two is stored without padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.texts import bound_batches, slices
from wardwatch.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
SENTENCE_PENALTY = 1.0
TOKEN_PENALTY = 12.0
#: Longest stretch without a sentence end before cuts inside are considered.
STRETCH = 48
#: Word pieces remembered per task; about 250 bytes each.
REMEMBERED = 250_000

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank before a visible character always begins a new piece of ``SPLIT``.
PIECE_START = re.compile(r" (?=\S)")
OTHER_BLANKS = re.compile(r" (?!\S)")
#: Rows of blanks (Unicode white space) that ``SPLIT`` may be too long for.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


class WordEncoder:
    """Byte-level BPE ids of texts, each distinct word encoded once.

    Equal to encoding the whole text: the vocabulary's split pattern never
    joins characters across a blank that a visible character follows.
    """

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.tokens = [*ranks, END_OF_TEXT.encode()]
        self.opens = np.array([token.startswith(b" ") for token in self.tokens])
        self.ids: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for blanks in LONG_BLANKS.finditer(text):
            # The pattern takes all blanks as one piece, but leaves the last one to a visible character after them.
            end = blanks.end() - (blanks.end() < len(text))
            ids += self.encoding.encode(text[at : blanks.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[blanks.start() : end])
            at = end
        return np.array(ids + self.encoding.encode(text[at:], allowed_special="all"), "<u4")

    def _learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        new = words - self.ids.keys()
        plain = [w for w in new if " " not in w]
        ids = self._encode("".join([f" {w}" for w in plain]))
        starts = np.flatnonzero(self.opens[ids]).tolist() if plain else []
        packed = ids.tobytes()
        for word, a, b in zip(plain, starts, [*starts[1:], len(ids)]):
            self.ids[word] = packed[4 * a : 4 * b]
        for word in new.difference(plain):
            self.ids[word] = self._encode(f" {word}").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text."""
        split = [(PIECE_START.split(t) if OTHER_BLANKS.search(t) else t.split(" ")) for t in texts]
        self._learn({word for words in split for word in words[1:]})
        known = self.ids.__getitem__
        return [np.frombuffer(self._encode(words[0]).tobytes() + b"".join(map(known, words[1:])), "<u4") for words in split]


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """(positions, penalties) of cuts in a token stream, in order.

    ``sentence_ends`` marks by token id what ends a sentence.  Longer stretches
    without an end get cuts at every ``stretch`` tokens.
    """
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[1:][sentence_ends[ids]] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    at = np.concatenate(([0], np.flatnonzero(np.isfinite(penalty))))
    fill = (np.diff(at) - 1) // stretch
    nth = np.arange(fill.sum()) - np.repeat(np.cumsum(fill) - fill, fill) + 1
    penalty[np.repeat(at[:-1], fill) + nth * stretch] = TOKEN_PENALTY
    positions = np.flatnonzero(np.isfinite(penalty))
    return positions, penalty[positions]


def best_cuts(positions: list[int], penalties: list[float], length: int = SEQUENCE_TOKENS) -> list[int]:
    """The cheapest ends of sequences of at most ``length`` tokens, the last position included."""
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    cost, before = {0: 0.0}, {}
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for i, penalty in zip(positions, penalties):
        while queue[0][1] < i - length:
            queue.popleft()
        least, start = queue[0]
        least += length - i
        for power in powers:
            other = cost.get(i - power)
            if other is not None and other < least:
                least, start = other, i - power
        cost[i], before[i] = least + penalty, start
        key = least + penalty + i
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, at = [], positions[-1]
    while at > 0:
        cuts.append(at)
        at = before[at]
    return cuts[::-1]


def _packer(encoder: WordEncoder, sentence_ends: np.ndarray, length: int):
    """Packs one run of documents: record batches of pieces, and the sequences used."""

    def pack(doc_ids: pa.Array, texts: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        end = np.array([END_OF_DOCUMENT], "<u4")
        encoded = encoder.encode([t.decode() for t in texts])
        ids = np.concatenate([part for document in encoded for part in (document, end)])
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        ends = np.cumsum(sizes)
        positions, penalties = possible_cuts(ids, ends, sentence_ends, min(STRETCH, length))
        cuts = np.array(best_cuts(positions.tolist(), penalties.tolist(), length))
        stops = np.union1d(ends, cuts)
        starts = np.concatenate(([0], stops[:-1]))
        document = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right")
        packed = ids.tobytes()
        columns = {
            "doc_id": doc_ids.take(pa.array(document)),
            "start": starts - (ends - sizes)[document],
            "length": stops - starts,
            "ids": pa.array([packed[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
            "doc_tokens": sizes[document],
            "sequence_id": first_sequence + sequence,
            "offset": starts - np.concatenate(([0], cuts))[sequence],
        }
        return pa.RecordBatch.from_pydict(columns), len(cuts)

    return pack


def pack_documents(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) laid out in sequences of ``length`` tokens.

    Each document's token ids, and an id 0 after them, lie in one or more
    pieces.  A piece has the document's ``start`` (ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the document's
    length with the id 0), and its ``sequence_id`` and ``offset`` there.

    A null or empty text is its id 0 alone.  Null and repeated doc_ids are
    kept: each row is packed by itself.  Nothing is shuffled: a task packs the
    rows it reads, in their order, so running it again gives the same pieces.
    """
    bound_batches()
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_dir)
        sentence_ends = np.array([token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n") for token in encoder.tokens])
        pack = _packer(encoder, sentence_ends, length)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                pieces, used = pack(batch.column(0).slice(at, len(texts)), texts, sequence)
                yield pieces
                at, sequence = at + len(texts), sequence + used

    return documents.select("doc_id", "text").mapInArrow(
        pack_all, f"doc_id {doc_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_digests(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The pieces of ``pack_documents`` with the CRC-32 of their ids in place of the ids."""
    return pack_documents(documents, tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    ``tokenizer_dir`` holds the vocabulary; the default is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return packed_digests(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
