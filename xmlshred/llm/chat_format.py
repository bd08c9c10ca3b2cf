"""Chat conversations as training text with a loss flag for each segment.

A declarative template names the markers around a turn, the roles that may
follow each other and the roles whose text bears loss.  A finite-state machine
over the roles checks the order of the turns; its state is the role before.
Characters that could be read as markers are escaped inside texts and roles,
so the turns can be read back exactly whatever they say.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = ""
CONTROL = "\\<>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers hold unescaped ``<`` and ``>``; nothing else does."""

    head: str = "<turn "
    head_end: str = ">"
    tail: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def turn_pattern(self) -> re.Pattern:
        plain = r"([^\\<>]*+(?:\\.[^\\<>]*+)*+)"  # possessive: a long text needs no memory for ways back
        return re.compile(re.escape(self.head) + plain + re.escape(self.head_end) + plain + re.escape(self.tail), re.S)


def _escaped(text: Column) -> Column:
    for c in CONTROL:
        text = F.replace(text, F.lit(c), F.lit("\\" + c))
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each row of ``turns`` (columns conv_id, turn, role, text):
    ``conv_id``, ``position`` (1, 2, ... in the conversation), ``in_order``
    (the role may follow the one before) and ``segments``, the parts of the
    formatted turn with their loss flags.

    Turns follow each other by ``turn``, null first; rows that share a turn by
    role and text.  Null roles and texts are empty; rows without conv_id form a
    conversation of their own; an empty table gives an empty result.  A
    conversation stays a set of rows, so a very long one is never built as one
    value.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("before", F.lag("role", 1, START).over(order)).withColumn("position", F.row_number().over(order).cast("long"))
    allowed = F.lit(False)
    for before, after in template.next_roles.items():
        allowed = F.when(F.col("before") == before, F.col("role").isin(*after)).otherwise(allowed)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return rows.select("conv_id", "position", allowed.alias("in_order"), F.array(
        segment(F.concat(F.lit(template.head), _escaped(F.col("role")), F.lit(template.head_end)), F.lit(False)),
        segment(_escaped(F.col("text")), F.col("role").isin(*template.loss_roles)),
        segment(F.lit(template.tail), F.lit(False))).alias("segments"))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What rows written by ``format_turns`` say, per conversation: ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss flags),
    ``formatted_chars`` and ``valid`` (every turn in order).

    The turns are read from the formatted text alone.  Rows stream through a
    task in order, so a conversation of any length needs the memory of a turn.
    """
    schema = T.StructType([
        formatted.schema["conv_id"], T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()), T.StructField("valid", T.BooleanType())])
    pattern = template.turn_pattern()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if not state or state[0] != row["conv_id"]:
                    done += [state] if state else []
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in row["segments"])
                role, text = pattern.fullmatch(whole).groups()
                state[1] += 1
                state[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                for s in row["segments"]:
                    if s["loss"]:
                        state[3] += len(unescaped(s["text"]))
                        state[4].update(unescaped(s["text"]).encode())
                state[5] += len(whole)
                state[6] &= row["in_order"]
            yield result(done)
        yield result([state] if state else [])

    def result(done: list) -> pa.RecordBatch:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in s] for s in done]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, schema)
