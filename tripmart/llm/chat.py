"""Training text from chat logs: events folded into final messages, then rendered with a loss mask.

Events have ``conv_id``, ``seq``, ``message``, ``role``, ``kind`` and ``text``.  Kinds: ``start`` opens a message
with some text, ``delta`` adds text, ``edit`` replaces the text, and ``regenerate`` drops
it for the deltas that follow.  Events of one message are folded together, so that
a conversation with very many messages spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_RENDERED = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``position`` (its first event's ``seq``), ``role`` and ``text``.

    Null texts count as empty.  A null role is taken from the message's other events, and is empty if
    all are null.  An event that is repeated in every column counts once.
    """
    steps = F.sort_array(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    resets = F.transform(F.col("steps"), lambda step, i: F.when(step["kind"] == "delta", 1).otherwise(i + 1))
    live = F.slice("steps", F.array_max(resets), F.size("steps"))
    text = F.array_join(F.transform(live, lambda step: F.when(step["kind"] == "regenerate", "").otherwise(step["text"])), "")
    folded = events.groupBy("conv_id", "message").agg(
        steps.alias("steps"),
        F.min("seq").alias("position"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    return folded.select("conv_id", "message", "position", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    r"""Puts one more backslash into whatever looks like a control string: ``<|`` becomes ``<\|``, and ``<\|`` ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds ``rendered``, ``loss_start`` and ``loss_length`` (code points of ``rendered`` under the loss mask).

    A conversation's training text is its messages' ``rendered`` in order of ``position``.  The
    mask covers the texts of ``trained_role`` and nothing else.  A line feed in a role becomes ``<|line|>``.
    """
    role = F.regexp_replace(escape(F.col("role")), "\n", "<|line|>")
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    return messages.select(
        *(x for x in messages.columns if x not in ("rendered", "loss_start", "loss_length")),
        F.concat(head, body, F.lit(f"{END}\n")).alias("rendered"),
        F.length(head).cast("bigint").alias("loss_start"),
        F.when(F.col("role") == trained_role, F.length(body)).otherwise(0).cast("bigint").alias("loss_length"),
    )


def parse(rendered: str) -> tuple[str, str]:
    """The role and text that one rendered message stands for."""
    role, text = _RENDERED.fullmatch(rendered).groups()
    return unescape(role.replace("<|line|>", "\n")), unescape(text)


class _Digest:
    """What is read back from one conversation's rendered messages, one at a time."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss, self.formatted = conv_id, 0, 0, 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, loss_start: int, loss_length: int) -> None:
        role, text = parse(rendered)
        trained = unescape(rendered[loss_start : loss_start + loss_length])
        self.all_text.update(f"{role}\n{text}\n".encode())
        self.loss_text.update(trained.encode())
        self.turns, self.loss, self.formatted = self.turns + 1, self.loss + len(trained), self.formatted + len(rendered)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_text.hexdigest(), self.loss, self.loss_text.hexdigest(), self.formatted


def digests(rendered: DataFrame) -> DataFrame:
    """Reads rendered conversations back: one row each, with lengths and checksums of all text and of the text under the mask.

    A conversation's messages stream through one task in order and are never held together.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(found: list[_Digest]) -> pa.RecordBatch:
        columns = zip(*(x.row() for x in found))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Digest] = []
        for batch in batches:
            for conv_id, text, start, length in zip(*(batch[i].to_pylist() for i in range(4))):
                if not held or held[-1].conv_id != conv_id:
                    held.append(_Digest(conv_id))
                held[-1].add(text, start, length)
            if len(held) > 1000:
                yield table(held[:-1])
                held = held[-1:]
        if held:
            yield table(held)

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "position", "message")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.select("conv_id", "rendered", "loss_start", "loss_length").mapInArrow(read, schema)
