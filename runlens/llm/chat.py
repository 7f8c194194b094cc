"""Chat logs: events become final messages, and messages become training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.text import grouped

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"
# The backslash, and the first character of the template's markers and of those that tokenizers often reserve.
RESERVED = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
PIECES = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("text", pa.string()),
                    ("offset", pa.int64()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
PIECES_DDL = "conv_id long, turn long, text string, offset long, loss_start long, loss_end long"
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
DIGESTS_DDL = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    """The text with a backslash inside every control string, so that none is left whole."""
    return RESERVED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(kinds: list[str | None], texts: list[str | None]) -> str:
    """The final text of one message from its events in order.

    ``edit`` replaces the text, ``regenerate`` starts it anew, and every other kind adds to it.
    """
    held: list[str] = []
    for kind, text in zip(kinds, texts):
        if kind in ("edit", "regenerate"):
            held.clear()
        held.append(text or "")
    return "".join(held)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and the range of characters in it that the loss counts."""
    head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
    end = len(head) + len(body)
    return head + body + END, len(head) if role == LEARNED else end, end


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = piece.removeprefix(TURN).removesuffix(END).split(TEXT)
    return unescape(role), unescape(text)


def format_conversations(log: DataFrame) -> DataFrame:
    """Rebuild conversations from their event log and render them, one row per turn.

    ``log`` has conv_id, turn (the message's place), message_id, seq (order of a message's events),
    kind, role and text. It is partitioned by conversation and sorted; each task then folds one
    message at a time, so a conversation of any length takes no more memory than its longest message.
    The rendered turns of a conversation, joined in order, are its training text: ``offset`` is where a
    turn begins there, and ``loss_start`` to ``loss_end`` is the part of the turn to learn (only texts
    of the assistant; empty for other roles).

    Messages with equal turns follow by message_id. A message's role is that of its last event that
    names one, else empty. NULL texts are empty; NULLs in turn, message_id and seq come first; rows
    without a conv_id form a conversation of their own. Events of one message with equal seq follow by
    kind and text. Other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last, turn, offset = [], 0, (), 0, 0
        for (conv_id, _, _), (_, kinds, texts, roles) in grouped(batches, 3):
            if (conv_id,) != last:
                last, turn, offset = (conv_id,), 0, 0
            piece, start, end = render(next((r for r in reversed(roles) if r is not None), ""), fold(kinds, texts))
            rows.append((conv_id, turn, piece, offset, start, end))
            turn, offset, held = turn + 1, offset + len(piece), held + len(piece)
            if held >= BATCH_CHARS:
                yield _batch(rows, PIECES)
                rows, held = [], 0
        yield _batch(rows, PIECES)

    order = ["conv_id", "turn", "message_id", "seq", "kind", "text"]
    return (log.select(*order, "role").repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(run, PIECES_DDL))


def conversation_digests(log: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its training text.

    One row per conversation: n_turns; turns_sha256 over role, newline, text and newline of each turn;
    loss_chars and loss_sha256 over all text to learn; formatted_chars, the length of the training
    text. Turns are read in the tasks that render them, as a stream.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None
        for batch in batches:
            for conv_id, _, piece, offset, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if offset == 0:
                    if last:
                        rows.append(last.row())
                    last = _Digest(conv_id)
                last.add(piece, piece[start:end])
            if len(rows) >= 10_000:
                yield _batch(rows, DIGESTS)
                rows = []
        if last:
            rows.append(last.row())
        yield _batch(rows, DIGESTS)

    return format_conversations(log).mapInArrow(run, DIGESTS_DDL)


class _Digest:
    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.chars, self.learned = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, learned: str) -> None:
        self.turns += 1
        self.chars += len(piece)
        self.all.update("{}\n{}\n".format(*read_turn(piece)).encode())
        text = unescape(learned)
        self.learned += len(text)
        self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
