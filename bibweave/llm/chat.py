"""Format conversations for training, in a template that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``
with a line feed.  Each turn is parsed again; one that doesn't come back as it was
holds something that looks like the template, and is escaped.  So control strings
stand only where turns begin and end.  The loss mask covers what the assistant says,
and nothing else.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# An escaped character is a backslash, its code in hexadecimal and a semicolon.
_CONTROL = re.compile(r"<(?=\|im_(?:start|end)\|>)|\\(?=[0-9a-f]{1,2};)")
_CONTROL_IN_ROLE = re.compile(_CONTROL.pattern + r"|\n")
_ESCAPED = re.compile(r"\\([0-9a-f]{1,2});")
# Neither a role nor a text goes on over a control string.
_BRACKET = r"<(?!\|im_(?:start|end)\|>)"
_TURN = re.compile(rf"{re.escape(START)}((?:[^<\n]|{_BRACKET})*+)\n((?:[^<]++|{_BRACKET})*+){re.escape(END)}\n")

Turn = tuple[str, str]


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda m: f"\\{ord(m[0]):x};", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def parse(formatted: str) -> list[Turn] | None:
    """Role and text of each turn; None if anything stands outside the turns, or a control string inside one."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := _TURN.match(formatted, at)):
            return None
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the assistant's texts begin and end in it."""
    written = list(turns)
    for i, turn in enumerate(turns):
        if parse(f"{START}{turn[0]}\n{turn[1]}{END}\n") != [turn]:
            written[i] = (escape(turn[0], _CONTROL_IN_ROLE), escape(turn[1]))
    parts, spans, at = [], [], 0
    for (role, _), (name, text) in zip(turns, written, strict=True):
        head = f"{START}{name}\n"
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts.append(f"{head}{text}{END}\n")
        at += len(parts[-1])
    formatted = "".join(parts)
    if parse(formatted) != turns:
        raise ValueError("the formatted conversation doesn't read back as it was")
    return formatted, spans


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (start and end in characters) of each conversation.

    ``rows`` has conv_id, turn, role and text.  Turns go by ``turn``, equal ones by role
    and text; repeated rows stay.  A null role or text is written as an empty one.
    """
    ship_package(rows.sparkSession)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def formatted(conversations: pa.Array) -> pa.Array:
        found = [render([(t["role"], t["text"]) for t in turns]) for turns in conversations.to_pylist()]
        marks = [[{"start": a, "end": b} for a, b in s] for _, s in found]
        return pa.StructArray.from_arrays([pa.array([f for f, _ in found], pa.string()), pa.array(marks, spans)], names=["formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.formatted", "f.loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Add turns (role and text) and learned (the unescaped text under the loss mask)."""
    ship_package(formatted.sparkSession)
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("turns array<struct<role:string,text:string>>, learned string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        turns = [[{"role": r, "text": t} for r, t in parse(x)] for x in texts]
        learned = ["".join(unescape(x[s["start"] : s["end"]]) for s in marks) for x, marks in zip(texts, spans.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(turns, turn), pa.array(learned, pa.string())], names=["turns", "learned"])

    return formatted.withColumn("r", read("formatted", "loss_spans")).select(*formatted.columns, "r.turns", "r.learned")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and sum up what can be read back from each."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(rows)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
