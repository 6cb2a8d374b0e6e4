"""Chat conversations as training text, with a mask of the text to learn from.

A template says how a turn is written and which roles are learned. A finite-state
machine over the roles checks the order of turns. Control strings inside texts
are escaped, so that the formatted text reads back into the same turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which role may follow which; None stands for the start of a conversation.
TURN_ORDER = {
    None: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class Template:
    """How turns are written: ``before``, the role, ``between``, the text, ``after``."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    # Never left as they are inside a text: this template's marks and those of other common ones.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
    order: dict = field(default_factory=lambda: TURN_ORDER)

    @cached_property
    def marks(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in self.control))

    def escape(self, text: str) -> str:
        r"""One more backslash after the first character of each control string: ``<s>`` becomes ``<\s>``."""
        return self.marks.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self.marks.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


SEGMENTS = "conv_id long, turn_no long, text string, loss boolean, in_order boolean"
READ = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], most: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names=names)


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of formatted text, three for each turn: its opening, its text and its end.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A null text or role counts as empty; rows with a null
    ``conv_id`` form one conversation. Rows that share a turn number all stay,
    ordered by role and text. ``loss`` marks the segments to learn from. A turn
    that may not follow the one before has ``in_order`` false, and the check
    goes on from its role. The segments of a conversation come together and in
    order, read one by one, so a task holds one turn at a time.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, last, n = object(), None, 0
        for conv_id, role, text in rows_of(batches):
            if conv_id != conversation:
                conversation, last, n = conv_id, None, 0
            role = role or ""
            in_order = role in template.order.get(last, ())
            name = template.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
            yield conv_id, n, f"{template.before}{name}{template.between}", False, in_order
            yield conv_id, n, template.escape(text or ""), role in template.learned, in_order
            yield conv_id, n, template.after, False, in_order
            last, n = role, n + 1

    names, types = ["conv_id", "turn_no", "text", "loss", "in_order"], [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(lambda batches: batches_of(segments(batches), names, types), SEGMENTS)


def read_chats(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back, one row for each.

    ``segments`` come as ``format_chats`` returns them. Returns the number of
    turns, a digest of roles and texts, the length and digest of the text to
    learn from, the length of the formatted text, and whether all turns came in
    order.
    """
    turn = re.compile(f"{re.escape(template.before)}(.*?){re.escape(template.between)}(.*){re.escape(template.after)}", re.DOTALL)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, n, written, loss_chars, in_order, parts = None, 0, 0, 0, True, []
        turns, learned = sha256(), sha256()
        for conv_id, _, text, loss, fits in rows_of(batches):
            if conv_id != conversation:
                if n:
                    yield conversation, n, turns.hexdigest(), loss_chars, learned.hexdigest(), written, in_order
                conversation, n, written, loss_chars, in_order, parts = conv_id, 0, 0, 0, True, []
                turns, learned = sha256(), sha256()
            written += len(text)
            in_order &= fits
            parts.append(text)
            if loss:
                plain = template.unescape(text)
                loss_chars += len(plain)
                learned.update(plain.encode())
            if text == template.after:
                role, said = turn.fullmatch("".join(parts)).groups()
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], template.unescape(role))
                turns.update(f"{role}\n{template.unescape(said)}\n".encode())
                n, parts = n + 1, []
        if n:
            yield conversation, n, turns.hexdigest(), loss_chars, learned.hexdigest(), written, in_order

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    return segments.mapInArrow(lambda batches: batches_of(summaries(batches), names, types), READ)
