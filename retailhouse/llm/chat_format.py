"""Chat conversations as training text, with attachments as placeholders and a loss mask.

A turn is a list of typed parts: text, images, audio and documents. A visitor flattens it
into text with one placeholder for each attachment, in order, and records what the
placeholder stands for and how many tokens it expands to. Control strings that mark turns
and attachments are escaped where a text holds them, so the output reads back exactly.

Conversations are formatted as a stream of turns in order, and a very long one is cut into
pieces between turns, so no task ever holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What begins and ends a turn of each role. Other roles are named within OTHER_ROLE.
ROLES = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}
OTHER_ROLE = ("[ROLE] ", "[TEXT] ", " [/ROLE]")
#: The role whose text is learned.
LEARNED = "assistant"

#: Side of the square of pixels that makes one token of an image.
PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1_000

#: Characters after which a conversation goes on in a new piece.
PIECE_CHARS = 1_000_000
ROWS_AT_ONCE = 500

_CONTROL = re.compile(r"([<\[])(\\*)(/s>|image>|audio>|document>|/?SYS\]|/?INST\]|/?ROLE\]|TEXT\])")
_TURN = re.compile(
    r"\[SYS\] (?P<system>.*?) \[/SYS\]|\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ROLE\] (?P<role>.*?)\[TEXT\] (?P<other>.*?) \[/ROLE\]|(?P<assistant>.*?)</s>", re.DOTALL)

PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_PIECES = "piece long, formatted string, loss array<struct<start:long,end:long>>, attachments array<struct<kind:string,ref:string,tokens:long,at:long>>"


def escaped(text: str) -> str:
    """``text`` with a backslash, or one more, after the first character of each control string."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


class PartVisitor:
    """Writes the parts of turns one after the other, noting where texts and attachments stand."""

    def __init__(self) -> None:
        self.written: list[str] = []
        self.length = 0
        self.texts: list[dict] = []
        self.attachments: list[dict] = []
        self._run: list[str] = []
        self._visits = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio}

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit(self, parts: list[dict | None] | None) -> None:
        for part in parts or ():
            if part is not None:
                self._visits.get(part["type"], self.visit_document)(part)
        self.end_text()

    def visit_text(self, part: dict) -> None:
        self._run.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": max(1, tokens), "at": self.length})
        self.write(f"<{kind}>")

    def end_text(self) -> None:
        """Neighbouring texts are escaped as one, since a control string may reach over both."""
        text = escaped("".join(self._run))
        self._run = []
        if text:
            self.texts.append({"start": self.length, "end": self.length + len(text)})
            self.write(text)


def write_turn(to: PartVisitor, role: str, parts: list[dict | None] | None) -> list[dict]:
    """Write one turn and return the places of its text that are learned."""
    before, after = ROLES.get(role) or (OTHER_ROLE[0] + escaped(role) + OTHER_ROLE[1], OTHER_ROLE[2])
    first = len(to.texts)
    to.write(before)
    to.visit(parts)
    to.write(after)
    return to.texts[first:] if role == LEARNED else []


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn; attachments stand in the text as their placeholders."""
    for turn in _TURN.finditer(formatted):
        role = "other" if turn.lastgroup == "other" else turn.lastgroup
        yield unescaped(turn["role"]) if role == "other" else role, unescaped(turn[role])


def text_parts(text: Column) -> Column:
    """The parts of a turn that is text alone."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type:string,text:string>>")


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one partition, its rows in order; a task reads them as a stream."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, formatted, loss, attachments), one row for each piece of a conversation.

    ``turns`` has conv_id, turn, role and parts, an array of structs with type and text, and
    ref, width, height, seconds and pages where there are attachments. Joined in order of
    ``piece``, ``formatted`` is the training text; all but extremely long conversations have
    one piece, 0. ``loss`` lists the places in it that are learned: the texts of assistant
    turns without their marks. ``attachments`` has kind, ref, the tokens that the placeholder
    expands to, and its place. All places count code points from 0.

    Turns are ordered by turn, nulls first, then by role and parts; repeated rows are repeated
    turns. A null role is an empty one, a null text is empty, and null parts are skipped. Parts
    of an unknown type count as documents; unknown sizes make an attachment of one token.
    Turns with a null conv_id make one conversation. Other columns are not used.
    """
    names = ("type", "text", "ref", "width", "height", "seconds", "pages")
    known = turns.schema["parts"].dataType.elementType.names
    whole = F.transform("parts", lambda p: F.when(p.isNotNull(), F.struct(*(p[n].alias(n) if n in known else F.lit(None).alias(n) for n in names))))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), whole.cast(PARTS).alias("parts"))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, schema = [], None
        conv_id, piece, to, loss = None, 0, PartVisitor(), []

        def row() -> dict:
            return {"conv_id": conv_id, "piece": piece, "formatted": "".join(to.written), "loss": loss, "attachments": to.attachments}

        for batch in batches:
            schema = schema or _piece_schema(batch.schema.field("conv_id").type)
            for turn in batch.to_pylist():
                changed = turn["conv_id"] != conv_id
                if to.written and (changed or to.length >= PIECE_CHARS):
                    done.append(row())
                    to, loss, piece = PartVisitor(), [], piece + 1
                if changed:
                    conv_id, piece = turn["conv_id"], 0
                loss += write_turn(to, turn["role"], turn["parts"])
                if len(done) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
        if to.written:
            yield pa.RecordBatch.from_pylist([*done, row()], schema)

    return _in_order(rows, "turn", "role", "parts").mapInArrow(write, f"conv_id {id_type}, {_PIECES}")


def _piece_schema(id_type: pa.DataType) -> pa.Schema:
    place = pa.struct({"start": pa.int64(), "end": pa.int64()})
    attachment = pa.struct({"kind": pa.string(), "ref": pa.string(), "tokens": pa.int64(), "at": pa.int64()})
    return pa.schema({"conv_id": id_type, "piece": pa.int64(), "formatted": pa.string(), "loss": pa.list_(place), "attachments": pa.list_(attachment)})


def chat_digests(pieces: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back, one row each, to compare with their source.

    n_turns counts the turns, and turns_sha256 is the SHA-256 of role, line feed, text and line
    feed of each. loss_chars and loss_sha256 are the length and SHA-256 of all learned text,
    and formatted_chars is the length of the whole, marks included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, sums = None, None
        for batch in batches:
            ended = []
            for piece in batch.to_pylist():
                if sums is None or piece["conv_id"] != conv_id:
                    if sums:
                        ended.append(sums.row(conv_id))
                    conv_id, sums = piece["conv_id"], _Sums()
                sums.add(piece)
            yield pa.RecordBatch.from_pylist(ended, _Sums.schema(batch.schema.field("conv_id").type))
        if sums:
            yield pa.RecordBatch.from_pylist([sums.row(conv_id)], _Sums.schema(batch.schema.field("conv_id").type))

    id_type = pieces.schema["conv_id"].dataType.simpleString()
    rows = _in_order(pieces.select("conv_id", "piece", "formatted", "loss"), "piece")
    return rows.mapInArrow(read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Sums:
    """Running counts and digests of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, piece: dict) -> None:
        formatted = piece["formatted"]
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        for place in piece["loss"]:
            text = unescaped(formatted[place["start"] : place["end"]])
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self, conv_id: object) -> dict:
        return {"conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}

    @staticmethod
    def schema(id_type: pa.DataType) -> pa.Schema:
        return pa.schema({"conv_id": id_type, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
