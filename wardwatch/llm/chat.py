"""Chat transcripts as training text, with a mask over the assistant's texts.

The template is a black box: a function from a list of (role, text) turns to
one string.  To find where a turn lies in its output, successive prefixes of
the conversation are rendered and compared: what an output adds to the one
before is the new turn.  If an output doesn't begin with the one before, the
template rewrites history, and its spans can't be trusted.  Where the text
lies inside its turn is found by rendering the turn with two one-letter texts:
the outputs differ only there.

Prefixes are rendered over the last ``CONTEXT`` turns, so the work grows in
proportion to a conversation's length, and long transcripts come in pieces.
What a template does to turns further back shows when the whole conversation
is rendered, at 32, 64, 128 and so on turns and at its end: unless the output
is the text written so far, it rewrites history, too.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTEXT = 16
PIECE_CHARS = 1_000_000
START, STOP = "<|im_start|>", "<|im_end|>"
TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(STOP)}\n", re.DOTALL)

PIECES = "conv_id {id}, piece bigint, text string, loss array<struct<start: bigint, length: bigint>>, rewrites_history boolean"
DIGESTS = "conv_id {id}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, or one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    role = lambda name: escape(name.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join([f"{START}{role(name)}\n{escape(text)}{STOP}\n" for name, text in turns])


def read_turns(text: str) -> Iterator[Turn]:
    """The turns in an output of ``marked_turns``."""
    for turn in TURN.finditer(text):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(turn[1]), flags=re.DOTALL)
        yield role, unescape(turn[2])


def added(template: Template, context: list[Turn], before: str, turn: Turn) -> tuple[str, str, tuple[int, int] | None, bool]:
    """(output with the turn, what it adds, where the text lies in that, whether history changed).

    ``before`` is the output for ``context``.  The place is None where the
    template changes the text by more than escaping or rewrites history.
    """
    output = template([*context, turn])
    if not output.startswith(before):
        return output, output[len(os.path.commonprefix([output, before])) :], None, True
    one, two = (template([*context, (turn[0], letter)]) for letter in "ab")
    head = len(os.path.commonprefix([one, two]))
    tail = one[head + 1 :]
    found = len(before) <= head <= len(output) - len(tail) and output.startswith(one[:head]) and output.endswith(tail) and two[head + 1 :] == tail
    return output, output[len(before) :], (head - len(before), len(output) - len(tail) - head) if found else None, False


class Transcript:
    """The output of one conversation, turn by turn, in pieces."""

    def __init__(self, conv_id, template: Template, learned: frozenset[str], turnwise: bool):
        self.conv_id, self.template, self.learned = conv_id, template, learned
        #: All turns, and a hash of all text, unless each turn is known to be rendered by itself.
        self.turns: list[Turn] | None = None if turnwise else []
        self.written = hashlib.sha256()
        self.context: list[Turn] = []
        self.output = template([])
        self.piece = self.size = 0
        self.rewritten = False
        self.texts: list[str] = []
        self.loss: list[tuple[int, int]] = []
        self._append(self.output)

    def _append(self, text: str) -> None:
        self.texts.append(text)
        self.size += len(text)
        if self.turns is not None:
            self.written.update(text.encode())

    def add(self, turn: Turn) -> None:
        if len(self.context) == CONTEXT:
            self.context = self.context[CONTEXT // 2 :]
            self.output = self.template(self.context)
        self.output, text, place, rewritten = added(self.template, self.context, self.output, turn)
        self.context.append(turn)
        self.rewritten |= rewritten
        if turn[0] in self.learned and place and not self.rewritten:
            self.loss.append((self.size + place[0], place[1]))
        self._append(text)
        if self.turns is not None:
            self.turns.append(turn)
            if len(self.turns) >= 2 * CONTEXT and len(self.turns).bit_count() == 1:
                self._compare_whole()

    def _compare_whole(self) -> None:
        if hashlib.sha256(self.template(self.turns).encode()).digest() != self.written.digest():
            self.rewritten, self.loss = True, []

    def finish(self) -> tuple:
        """The last piece."""
        if self.turns is not None and len(self.turns) > CONTEXT:
            self._compare_whole()
        return self.take()

    def take(self) -> tuple:
        row = (self.conv_id, self.piece, "".join(self.texts), self.loss, self.rewritten)
        self.piece, self.size, self.texts, self.loss = self.piece + 1, 0, [], []
        return row


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of about 8 MB."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > 8_000_000 or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _id_type(df: DataFrame) -> tuple[str, pa.DataType]:
    kind = df.schema["conv_id"].dataType
    return kind.simpleString(), to_arrow_type(kind)


def format_conversations(turns: DataFrame, template: Template = marked_turns, learned: frozenset[str] = frozenset({"assistant"}), turnwise: bool | None = None) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training text, in pieces of about ``PIECE_CHARS``.

    Columns: conv_id, ``piece`` (from 0), ``text``, ``loss`` (where the texts
    of the ``learned`` roles lie) and ``rewrites_history``; from the piece in
    which that is seen on, a conversation has no loss spans.

    Turns go by number, then role and text; repeated rows are repeated turns.
    Null roles and texts are empty, null numbers come first, and rows without
    conv_id form one conversation.

    Turns are streamed in order.  ``turnwise`` says that the template renders
    each turn by itself, as the default one does: then a task holds one piece
    however long a conversation is.  Of any other template nothing is known,
    so a task holds a conversation's turns to render them all together.
    """
    turnwise = template is marked_turns if turnwise is None else turnwise
    name, kind = _id_type(turns)
    schema = pa.schema([("conv_id", kind), ("piece", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("rewrites_history", pa.bool_())])

    def transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for conv_id, role, text in _rows(batches):
            if current is None or current.conv_id != conv_id:
                if current:
                    yield current.finish()
                current = Transcript(conv_id, template, learned, turnwise)
            elif current.size >= PIECE_CHARS:
                yield current.take()
            current.add((role, text))
        if current:
            yield current.finish()

    blank = lambda c: F.coalesce(c, F.lit("")).alias(c)
    ordered = (turns.select("conv_id", "turn", blank("role"), blank("text")).repartition("conv_id")
                    .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batches(transcripts(batches), schema, lambda row: len(row[2])), PIECES.format(id=name))


def transcript_digests(pieces: DataFrame) -> DataFrame:
    """What the pieces of ``format_conversations`` hold, read back from their text.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (all text under the mask, unescaped) and
    formatted_chars.  ``pieces`` must come straight from
    ``format_conversations``, whose order it relies on.
    """
    name, kind = _id_type(pieces)
    schema = pa.schema([("conv_id", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row = None
        for conv_id, piece, text, loss, _ in _rows(batches):
            if piece == 0:
                if row:
                    yield finished(row)
                row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, content in read_turns(text):
                row[1] += 1
                row[2].update(f"{role}\n{content}\n".encode())
            for span in loss:
                content = unescape(text[span["start"] : span["start"] + span["length"]])
                row[3] += len(content)
                row[4].update(content.encode())
            row[5] += len(text)
        if row:
            yield finished(row)

    finished = lambda row: tuple(v.hexdigest() if hasattr(v, "hexdigest") else v for v in row)
    return pieces.mapInArrow(lambda batches: _batches(digests(batches), schema, lambda row: 200), DIGESTS.format(id=name))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """All conversations formatted by the default template and read back."""
    return transcript_digests(format_conversations(turns))
