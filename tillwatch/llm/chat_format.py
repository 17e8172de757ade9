"""Conversations as training text that can be read back exactly.

A template marks where turns begin and end.  A text that contains such a
mark, or another string that tokenizers read as a control token, could pass
for a turn of its own.  So every rendered turn is parsed again and compared
with its source; where they differ, the control strings in the turn are
escaped until they agree.

Conversations are cut where tasks meet, so that a very long one is
formatted by many tasks, each holding a few million characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.row_streams import packed, unpacked
from tillwatch.session import materialize

#: A part of a conversation ends after the turn that reaches this many characters.
PART_CHARS = 1 << 22
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


class NotATurn(ValueError):
    """The text does not follow the template's grammar."""


@dataclass(frozen=True)
class Template:
    """Marks around the role and the text of a turn, and other strings that must not appear in either.

    An escaped control string has a backslash after its first character.
    One that already looks so gets one more, so escaping can be undone.
    """

    opening: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @cached_property
    def _controls(self) -> str:
        strings = [m.strip() for m in (self.opening, self.middle, self.closing)] + list(self.reserved)
        return "|".join(f"{re.escape(s[0])}{{0}}(?={{1}}{re.escape(s[1:])})" for s in strings)

    def _pattern(self, after_first: str, then: str) -> re.Pattern:
        return re.compile(self._controls.replace("{0}", after_first).replace("{1}", then))

    @cached_property
    def _control(self) -> re.Pattern:
        return self._pattern("", "")

    @cached_property
    def _looks_escaped(self) -> re.Pattern:
        return self._pattern("", r"\\*")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._pattern(r"\\", r"\\*")

    def escape(self, text: str) -> str:
        """``text`` without any control string."""
        return self._looks_escaped.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """What ``escape`` was given."""
        return self._escaped.sub(lambda found: found[0][:-1], text)

    def parse(self, formatted: str) -> list[Turn]:
        """The turns of a formatted text."""
        turns, at = [], 0
        while at < len(formatted):
            middle = formatted.find(self.middle, at)
            end = formatted.find(self.closing, middle)
            if not formatted.startswith(self.opening, at) or middle < 0 or end < 0:
                raise NotATurn(f"no turn at character {at}")
            turn = formatted[at + len(self.opening):middle], formatted[middle + len(self.middle):end]
            if any(self._control.search(part) for part in turn):
                raise NotATurn(f"a control string inside the turn at character {at}")
            turns.append((self.unescape(turn[0]), self.unescape(turn[1])))
            at = end + len(self.closing)
        return turns

    def _reads_back(self, formatted: str, turn: Turn) -> bool:
        try:
            return self.parse(formatted) == [turn]
        except NotATurn:
            return False

    def render(self, turn: Turn) -> tuple[str, int, int]:
        """The formatted turn, and where its text starts and ends in it."""
        role, text = turn
        for _ in range(2):
            start = len(self.opening) + len(role) + len(self.middle)
            formatted = f"{self.opening}{role}{self.middle}{text}{self.closing}"
            if self._reads_back(formatted, turn):
                return formatted, start, start + len(text)
            role, text = self.escape(turn[0]), self.escape(turn[1])
        raise ValueError("the template cannot hold this turn: its marks overlap")


TEMPLATE = Template()


def _parts(rows: Iterable[tuple], template: Template, part_chars: int) -> Iterator[tuple]:
    """(conversation, whole, formatted, places) for the sorted turns of one task."""
    first = True
    for conv, turns in groupby(rows, key=lambda row: row[0]):
        held, size, places, alone = [], 0, [], not first
        first = False
        for _, role, text in turns:
            if size >= part_chars:
                yield conv, False, "".join(held), places
                held, size, places, alone = [], 0, [], False
            formatted, start, end = template.render((role, text))
            if role == LEARNED_ROLE:
                places.append({"start": size + start, "end": size + end})
            held.append(formatted)
            size += len(formatted)
        yield conv, alone, "".join(held), places


def _last_is_open(parts: Iterator[tuple]) -> Iterator[tuple]:
    """The same parts, the last one no longer called whole: its conversation may go on in the next task."""
    before = None
    for part in parts:
        if before is not None:
            yield before
        before = part
    if before is not None:
        yield before[0], False, *before[2:]


def format_conversations(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    template: Template = TEMPLATE, part_chars: int = PART_CHARS,
) -> DataFrame:
    """Training text of every conversation: ``conv_col``, ``part``, ``whole``, ``formatted`` and ``learned``.

    A conversation's text is that of its parts, joined in order of
    ``part``.  ``whole`` marks parts that surely are whole conversations;
    a few others may be as well.  ``learned`` lists the characters of
    ``formatted`` that count for the loss, from start up to end: the texts
    of assistant turns.

    A null role or text counts as empty, turns without a number come
    first, and turns of equal number are ordered by role and text, repeated
    rows included.  An empty table gives an empty result; other columns
    are ignored.
    """
    rows = df.select(
        df[conv_col].alias("conv"), df[turn_col].alias("turn"), F.coalesce(df[role_col], F.lit("")).alias("role"),
        F.coalesce(df[text_col], F.lit("")).alias("text"),
    )
    # Borders between tasks are drawn by short keys only; the whole text settles what is left.
    short = ["conv", "turn", F.substring("role", 1, 32), F.substring("text", 1, 32)]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(tasks, *short).sortWithinPartitions(*short, "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            fields = [(conv_col, first.schema.field(0).type), ("whole", pa.bool_()), ("formatted", pa.string()), ("learned", pa.list_(place))]
            found = _parts(unpacked(chain([first], batches)), template, part_chars)
            yield from packed(_last_is_open(found), pa.schema(fields))

    kind = rows.schema["conv"].dataType.simpleString()
    schema = f"`{conv_col}` {kind}, whole boolean, formatted string, learned array<struct<start: long, end: long>>"
    parts = ordered.select("conv", "role", "text").mapInArrow(run, schema)
    return parts.select(conv_col, F.monotonically_increasing_id().alias("part"), "whole", "formatted", "learned")


DIGESTS = "conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(parts: Iterable[tuple[str, list[dict]]], template: Template) -> tuple:
    """Counts and digests of one conversation, from its formatted parts."""
    n_turns = loss_chars = formatted_chars = 0
    turns, loss = hashlib.sha256(), hashlib.sha256()
    for formatted, learned in parts:
        for role, text in template.parse(formatted):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
        for place in learned:
            text = template.unescape(formatted[place["start"]:place["end"]])
            loss_chars += len(text)
            loss.update(text.encode())
        formatted_chars += len(formatted)
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars


def round_trips(conversations: DataFrame) -> DataFrame:
    """What can be read back from the formatted ``conversations``: turns and learned text, as counts and SHA-256.

    Whole conversations are read where they were formatted.  Only parts
    of cut ones move, to be read in order by one task per conversation, a
    part at a time.
    """
    parts = format_conversations(conversations)
    kind = parts.schema["conv_id"].dataType.simpleString()
    digests = DIGESTS.format(kind=kind)
    names = [field.split()[0] for field in digests.split(", ")]
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    numbers = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            fields = list(zip(names, [first.schema.field(0).type, *numbers], strict=True))
            fields += [("part", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(place))]
            rows = (
                (conv, *_read_back([(formatted, learned)], TEMPLATE), None, None, None) if whole
                else (conv, *[None] * 5, part, formatted, learned)
                for conv, part, whole, formatted, learned in unpacked(chain([first], batches))
            )
            yield from packed(rows, pa.schema(fields))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            fields = list(zip(names, [first.schema.field(0).type, *numbers], strict=True))
            groups = groupby(unpacked(chain([first], batches)), key=lambda row: row[0])
            rows = ((conv, *_read_back((row[2:] for row in own), TEMPLATE)) for conv, own in groups)
            yield from packed(rows, pa.schema(fields))

    found = materialize(parts.mapInArrow(read, f"{digests}, part long, formatted string, learned array<struct<start: long, end: long>>"))
    cut = found.where("part is not null").select("conv_id", "part", "formatted", "learned")
    joined = cut.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join, digests)
    return found.where("part is null").select(names).unionByName(joined)
