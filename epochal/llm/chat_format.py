"""Training texts from conversations, and where each turn stands in them, for any chat template.

A template is a function from a list of turns to a text, and nothing else is known about it. The
conversation is rendered turn by turn: what the text gains when a turn is added is that turn's span.
A text that no longer starts with the one before shows that the template rewrites history, for
example by dropping earlier answers; such a conversation has no spans that hold for the whole text.
Where a turn's own words lie in its span is found by rendering two one-letter texts in its place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[Sequence[Turn]], str]

TURNS = "array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"


def escape(text: str) -> str:
    """Puts one more backslash into every `<|`, `<\\|`, `<\\\\|`..., so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def marked_turns(turns: Sequence[Turn]) -> str:
    """The template in use: `<|im_start|>role`, the text and `<|im_end|>`, with control strings escaped."""
    return "".join([f"<|im_start|>{_one_line(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns])


def read_marked_turns(text: str) -> list[Turn]:
    """The turns that `marked_turns` made the text from."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    return [(re.sub(r"\\([n\\])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role)), unescape(said)) for role, said in found]


def _one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def locate_turns(template: Template, turns: Sequence[Turn]) -> tuple[str, list[tuple] | None, int | None]:
    """The whole text, each turn's (role, start, end, text_start, text_end), and the first turn that
    rewrote the text before it, counted from 0. With such a turn there are no spans.

    Positions count characters, ends are exclusive. `text_start` and `text_end` are None where the
    template doesn't show the text as it is given, or frames it depending on what it says."""
    before, spans = template([]), []
    for n, (role, _) in enumerate(turns):
        now = template(turns[: n + 1])
        if not now.startswith(before):
            return template(turns), None, n
        start, end = len(before), len(now)
        one, other = (template([*turns[:n], (role, letter)])[start:] for letter in "ab")
        head = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), None)
        inside = (None, None)
        if head is not None:
            foot = len(one) - head - 1
            if now.startswith(one[:head], start) and now.endswith(one[head + 1 :]) and start + head <= end - foot:
                inside = (start + head, end - foot)
        spans.append((role, start, end, *inside))
        before = now
    return before, spans, None


def format_conversations(conversations: DataFrame, template: Template = marked_turns, id: str = "conv_id") -> DataFrame:
    """Per row of `conversations` (its id and `turns`, as `gather_turns` returns them): the id,
    `formatted`, `spans` (one per turn, see `locate_turns`) and `rewritten_by`, the first turn that
    changed the text before it, or NULL; `spans` is NULL then.

    A conversation without turns gives what the template makes of none. Repeated conversations give
    repeated results, an empty table an empty one. Time grows with the square of a conversation's
    number of turns, as every prefix of it is rendered."""

    @F.arrow_udf(f"formatted string, spans {TURNS}, rewritten_by int")
    def located(conversations: pa.Array) -> pa.Array:
        texts, spans, rewritten = [], [], []
        for turns in conversations:
            text, found, by = locate_turns(template, [(t["role"], t["text"]) for t in turns.as_py() or []])
            texts.append(text)
            spans.append(found and [dict(zip(names, s)) for s in found] if found is not None else None)
            rewritten.append(by)
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(spans, span_type), pa.array(rewritten, pa.int32())], ["formatted", "spans", "rewritten_by"]
        )

    names = ["role", "start", "end", "text_start", "text_end"]
    span_type = pa.list_(pa.struct([("role", pa.string()), *[(n, pa.int32()) for n in names[1:]]]))
    return conversations.select(F.col(id), located("turns").alias("made")).select(id, "made.*")


def read_back(formatted: Column, spans: Column, roles: Sequence[str] = ("assistant",)) -> Column:
    """From a text made by `marked_turns`: `turns` as read from it, and `learned`, all that the turns
    of `roles` say, taken from their spans, unescaped and joined."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pa.Array, places: pa.Array) -> pa.Array:
        turns, learned = [], []
        for text, spans in zip(texts.to_pylist(), places.to_pylist()):
            turns.append([{"role": role, "text": said} for role, said in read_marked_turns(text)])
            learned.append("".join([unescape(text[s["text_start"] : s["text_end"]]) for s in spans if s["role"] in roles]))
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, turn_type), pa.array(learned, pa.string())], ["turns", "learned"])

    return read(formatted, spans)
