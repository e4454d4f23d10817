"""Formatting conversations for training a chat model.

A message is a list of typed parts: text, images, audio and documents. A visitor turns them into one text
in which each attachment stands as a numbered placeholder, and records what each placeholder refers to and
how many tokens it will take once expanded. Only assistant texts count for the loss.

The template is

    <turn>ROLE<says>CONTENT</turn>

with a line end after each turn. In roles and texts ``&`` is written ``&amp;`` and ``<`` is written ``&lt;``,
so no text can close a turn, open one or pose as a placeholder, and reading it back restores every text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A part: kind is text, image, audio or document; text is for text parts, the rest describes attachments.
PART = "struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"

FORMATTED = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("n_turns", T.LongType()),
    T.StructField("formatted", T.StringType()),
    T.StructField("loss_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("place", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("tokens", T.LongType()),
    ]))),
])


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


class PartVisitor:
    """Writes the parts of one conversation in order. A subclass may change how a kind is sized."""

    PATCH = 28  # pixels a side of the square that takes one token
    AUDIO_TOKENS_A_SECOND = 25
    PAGE_TOKENS = 1024

    def __init__(self) -> None:
        self.written: list[str] = []
        self.length = 0
        self.loss_spans: list[list[int]] = []
        self.attachments: list[tuple[int, str, str | None, int]] = []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit(self, part: dict[str, Any], learned: bool) -> None:
        kind = part["kind"]
        if kind not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown kind of part: {kind}")
        getattr(self, f"visit_{kind}")(part, learned)

    def visit_text(self, part: dict[str, Any], learned: bool) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if learned and self.length > start:
            self.loss_spans.append([start, self.length])

    def visit_image(self, part: dict[str, Any], learned: bool) -> None:
        sides = [math.ceil((part[side] or 0) / self.PATCH) for side in ("width", "height")]
        self.attach(part, max(1, sides[0] * sides[1]))

    def visit_audio(self, part: dict[str, Any], learned: bool) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * self.AUDIO_TOKENS_A_SECOND)))

    def visit_document(self, part: dict[str, Any], learned: bool) -> None:
        self.attach(part, max(1, (part["pages"] or 0) * self.PAGE_TOKENS))

    def attach(self, part: dict[str, Any], tokens: int) -> None:
        self.attachments.append((self.length, part["kind"], part["reference"], tokens))
        self.write(f"<{part['kind']} {len(self.attachments)}>")


def format_messages(messages: list[dict[str, Any]], learned_role: str = "assistant") -> PartVisitor:
    """Visits messages ({role, parts}) in order and returns the visitor with all that it wrote."""
    visitor = PartVisitor()
    for message in messages:
        visitor.write(f"<turn>{escape(message['role'] or '')}<says>")
        for part in message["parts"] or []:
            visitor.visit(part, message["role"] == learned_role)
        visitor.write("</turn>\n")
    return visitor


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, with placeholders left out."""
    turns = (turn.split("<says>", 1) for turn in formatted.split("<turn>")[1:])
    return [(unescape(role), unescape(re.sub(r"<[^<>]*>", "", said.removesuffix("</turn>\n")))) for role, said in turns]


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted row per conversation.

    ``messages`` has conv_id, turn, role and parts (an array of ``PART``); other columns are ignored.
    Turns are ordered by number, then role, then parts, nulls first, and repeated rows stay repeated
    turns. A null role, text or list of parts is empty. Rows of a null conv_id form one conversation.
    Returns conv_id, n_turns, formatted, loss_spans (start and end of each learned text, in code points
    of ``formatted``) and attachments (place of the placeholder, kind, reference, tokens).
    Each conversation is a single row, so it must fit one task; any number of them may be alike.
    """
    turn = F.struct("turn", "role", F.col("parts").cast(f"array<{PART}>").alias("parts"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [format_messages([m if isinstance(m, dict) else m.asDict(True) for m in turns], learned_role) for turns in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "n_turns": [len(turns) for turns in batch["turns"]],
                "formatted": ["".join(v.written) for v in seen],
                "loss_spans": [v.loss_spans for v in seen],
                "attachments": [v.attachments for v in seen],
            })

    turns = messages.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.mapInPandas(write, FORMATTED)


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows of conv_id, turn, role and text."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), *[
        F.lit(None).cast(kind).alias(name)
        for name, kind in (("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    ])
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: digests of all turns and of the learned text.

    turns_sha256 covers role, line end, text, line end of each turn; loss_sha256 and loss_chars cover the
    unescaped text under the loss spans.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [read_turns(text) for text in batch["formatted"]]
            learned = ["".join(unescape(t[a:b]) for a, b in spans) for t, spans in zip(batch["formatted"], batch["loss_spans"], strict=True)]
            sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "n_turns": [len(t) for t in turns],
                "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(text) for text in learned],
                "loss_sha256": [sha(text) for text in learned],
                "formatted_chars": [len(text) for text in batch["formatted"]],
            })

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(digest, schema)
