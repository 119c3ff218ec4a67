"""Conversations as training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 18  # characters per stored block; a longer turn is a block of its own


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained, and which role may follow which.

    ``follows`` is the table of a finite-state machine whose state is the last role, at first
    the empty string.  Marks must begin with ``<|``, which texts and roles never contain once
    they are escaped: ``<|`` with any number of backslashes in between gets one more.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def allows(self, last: str, role: str) -> bool:
        return role in self.follows.get(last, ())

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The (text, loss) segments of one turn."""
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(f"{self.begin}{name}\n", False), (escape(text), role in self.trained), (f"{self.end}\n", False)]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        for turn in formatted.split(self.begin)[1:]:
            name, text = turn[:-len(self.end) - 1].split("\n", 1)
            yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name)), unescape(text)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as blocks of marked text.

    Turns are ordered by turn, then role, then text; null roles and texts count as empty,
    and rows without a conv_id form one conversation.  Other columns are ignored.

    Returns (conv_id, part, block, segments, first_role, last_role, in_order): the segments
    of a conversation's blocks, in the order of part and block, make up its text, and each
    says whether it is trained on.  ``in_order`` tells whether the block's own roles follow
    one another as the template allows.

    Tasks take ranges of the whole order, so a conversation of any length is spread over
    many of them, and only its few blocks meet later.
    """
    names = ["conv_id", "part", "block", "segments", "first_role", "last_role", "in_order"]
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("conv_id", "turn", "role", "text", "row")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0

        def stored() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), _SEGMENTS, pa.string(), pa.string(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        done, held, current, size = [], 0, None, 0
        for batch in batches:
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv or size > BLOCK:
                    if current:
                        done.append(tuple(current))
                        held += size
                    if held > 4 * BLOCK:
                        yield stored()
                        done, held = [], 0
                    current, size, block = [conv, part, block, [], role, role, True], 0, block + 1
                else:
                    current[6] = current[6] and template.allows(current[5], role)
                    current[5] = role
                current[3] += [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                size += len(text) + 32
        if current:
            done.append(tuple(current))
            yield stored()

    return ordered.mapInArrow(run, "conv_id long, part long, block long, segments array<struct<text: string, "
                                   "loss: boolean>>, first_role string, last_role string, in_order boolean")


def read_conversations(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Read formatted blocks back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the trained texts without escapes), formatted_chars, and
    in_order (whether the template allows the order of roles).  Blocks pass through one by
    one, so memory does not grow with a conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").drop("part", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            conv, n, whole, chars, loss, size, _, fine = state
            row = (conv, n, whole.hexdigest(), chars, loss.hexdigest(), size, fine)
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) if k == 0 else pa.array([v])
                                               for k, v in enumerate(row)], names)

        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    if state:
                        done.append(finished())
                    state = [row["conv_id"], 0, sha256(), 0, sha256(), 0, "", True]
                formatted = "".join(s["text"] for s in row["segments"])
                for role, text in template.turns(formatted):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for segment in row["segments"]:
                    if segment["loss"]:
                        text = unescape(segment["text"])
                        state[3] += len(text)
                        state[4].update(text.encode())
                state[5] += len(formatted)
                state[7] = state[7] and row["in_order"] and template.allows(state[6], row["first_role"])
                state[6] = row["last_role"]
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield finished()

    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long, in_order boolean")
