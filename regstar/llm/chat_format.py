"""Chat turns as training text: typed content parts, marked turns and a loss mask.

A visitor walks the typed parts of a turn. Text is escaped and kept; images, audio and
documents become numbered placeholders whose references and expanded token counts are
recorded beside the text. Turns are marked by control strings. Inside texts a control
string gets a backslash after its first character, which reading back removes, so no text
can pose as a turn.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: The typed content parts of a turn. ``text`` is set for text, ``uri`` for all others.
PARTS = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"
_ATTACHMENT = "struct<number int, type string, uri string, start long, tokens long>"


def escape(text: str) -> str:
    """Text in which no control string is left; ``unescape`` gives the text back."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


@dataclass(frozen=True)
class TokenRates:
    """Tokens that a model expands an attachment to."""

    image_patch: int = 28
    audio_second: float = 25.0
    document_page: int = 512


class PartVisitor:
    """Flattens the parts of one turn into text with placeholders, in order."""

    def __init__(self, rates: TokenRates):
        self.rates, self.text, self.attachments, self.length = rates, [], [], 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        side = self.rates.image_patch
        self._attach(part, math.ceil((part["width"] or side) / side) * math.ceil((part["height"] or side) / side))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.rates.audio_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * self.rates.document_page)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']}")

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "type": part["type"], "uri": part["uri"],
                                 "start": self.length, "tokens": tokens})
        self._add(f"<|{part['type']}_{number}|>")


def text_part(text: Column) -> Column:
    """A turn's plain text as its only content part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type string, text string>>")


def _assembler(learned: str, rates: TokenRates, plain: bool):
    """Joins the turns of sorted partitions into one row per conversation."""

    def row_of(conv: int | None, turns: list[tuple[str, str | list | None]]) -> dict:
        pieces, spans, attachments, length = [], [], [], 0
        for role, content in turns:
            visitor = PartVisitor(rates)
            visitor.attachments = attachments
            head = f"{START}{_role_line(role)}\n"
            visitor.length = length + len(head)
            if plain:
                visitor.visit_text({"text": content})
            else:
                for part in content or []:
                    visitor.visit(part)
            if role == learned:
                spans.append({"start": length + len(head), "chars": visitor.length - length - len(head)})
            pieces += [head, *visitor.text, f"{END}\n"]
            length = visitor.length + len(END) + 1
        return {"conv": conv, "formatted": "".join(pieces), "loss_spans": spans, "attachments": attachments}

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv", pa.int64()), ("formatted", pa.string()),
            ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("chars", pa.int64())]))),
            ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("uri", pa.string()),
                                                ("start", pa.int64()), ("tokens", pa.int64())])))])
        now, turns, rows, size = None, [], [], 0
        for batch in batches:
            for conv, role, content in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv != now:
                    rows.append(row_of(now, turns))
                    size += len(rows[-1]["formatted"])
                    turns = []
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                now = conv
                turns.append((role or "", content))
        if turns:
            rows.append(row_of(now, turns))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return assemble


def format_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         content: str = "text", learned_role: str = "assistant",
                         rates: TokenRates = TokenRates()) -> DataFrame:
    """One row per conversation: its key, ``formatted`` text, ``loss_spans`` and ``attachments``.

    ``content`` is a string or an array of typed parts (``PARTS``). Turns are ordered by
    ``turn`` (nulls last), then role and content, so repeated turn numbers have a fixed
    order; none is dropped. Null roles and contents count as empty; rows without a key
    form one conversation. ``loss_spans`` cover the texts of ``learned_role``, in code
    points of ``formatted``. Turns reach their task sorted, and a task holds one
    conversation at a time.
    """
    plain = dict(df.dtypes)[content] == "string"
    rows = df.select(F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                     F.col(content).alias("content"))
    order = ["conv", F.col("turn").asc_nulls_last(), "role", "content"]
    dealt = rows.repartition("conv").sortWithinPartitions(*order).select("conv", "role", "content")
    made = dealt.mapInArrow(
        _assembler(learned_role, rates, plain),
        "conv long, formatted string, loss_spans array<struct<start long, chars long>>, "
        f"attachments array<{_ATTACHMENT}>")
    return made.withColumnRenamed("conv", conv)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn, read back from a formatted conversation."""
    return [(_role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def with_digests(df: DataFrame, formatted: str = "formatted", spans: str = "loss_spans") -> DataFrame:
    """Add what can be read back from formatted conversations, for checks against their source.

    Adds n_turns, turns_sha256 (role and text of every turn, each followed by a line
    end), loss_chars and loss_sha256 (the unescaped texts under the loss mask, joined)
    and formatted_chars.
    """

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns = turns_of(text)
            learned = "".join(unescape(text[s["start"]:s["start"] + s["chars"]]) for s in mask)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          names)

    return df.withColumn("__read", read(F.col(formatted), F.col(spans))).select(*df.columns, "__read.*")
