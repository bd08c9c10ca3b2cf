"""Packing of examples into training sequences under several limits at once.

A sequence may hold a number of tokens, a number of segments and a number of
tokens that bear loss.  Each task packs the examples it has read: of those
waiting it places the one whose demands point most in the direction of what
is left in the open sequence (largest dot product).  When none fits whole, one
is cut to fill the rest, so a sequence stays short only when it has reached
its limit of segments or loss-bearing tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_rows import slices, texts
from .subwords import encoder

WAITING = 1024
ID_BYTES = 4


class Packer:
    """Packs waiting examples; emits (example, start, end, sequence, offset)."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.asarray([tokens, segments, loss_tokens], float)
        self.examples: list = []
        self.at = np.zeros((0, 3), np.int64)  # start of the rest, start of the loss, end
        self.sequence = 0

    def add(self, example, loss_from: int, length: int) -> None:
        self.examples.append(example)
        self.at = np.vstack([self.at, [0, loss_from, length]])

    def _open(self, tokens: int) -> Iterator[tuple]:
        """Fill one sequence of at most ``tokens`` tokens."""
        left, offset = self.limits.copy(), 0
        left[0] = tokens
        while len(self.examples) and left[0] >= 1 and left[1] >= 1:
            start, loss_from, end = self.at.T
            demand = np.stack([end - start, np.ones(len(start)), end - np.maximum(start, loss_from).clip(max=end)], 1)
            score = (demand / self.limits) @ (left / self.limits)
            fits = (demand <= left).all(1)
            k = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
            a, b = int(start[k]), int(end[k])
            if not fits[k]:
                b = int(min(b, a + left[0], max(a, loss_from[k]) + left[2]))
                if a == b:
                    break
            yield self.examples[k], a, b, self.sequence, offset
            offset += b - a
            left -= [b - a, 1, max(0, b - max(a, int(loss_from[k])))]
            if b == end[k]:
                self.examples[k] = self.examples[-1]
                self.at[k] = self.at[-1]
                self.examples.pop()
                self.at = self.at[:-1]
            else:
                self.at[k, 0] = b
        self.sequence += 1

    def pack(self, keep: int) -> Iterator[tuple]:
        """Fill sequences until at most ``keep`` examples wait.  With none to
        keep, the last tokens, too few for a full sequence, go to sequences
        whose lengths are powers of two and need no padding."""
        while len(self.examples) > keep:
            rest = int((self.at[:, 2] - self.at[:, 0]).sum())
            full = int(self.limits[0])
            yield from self._open(full if keep or rest >= full else 1 << (rest.bit_length() - 1))


def pack_examples(
    docs: DataFrame, tokenizer: str, prompt: str | None = None, max_tokens: int = 4096, max_segments: int = 1024,
    max_loss_tokens: int = 4096, end_id: int = 2, with_ids: bool = True,
) -> DataFrame:
    """Pack every row of ``docs`` (columns doc_id, text) and return its pieces.

    An example is the ids of the column ``prompt``, if named, which bear no
    loss, then the ids of the text and ``end_id``, which do.  Each id lies in
    exactly one piece: ``doc_id``, ``start`` (ids of the example before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (ids of the whole example),
    ``sequence_id``, ``offset`` (in the sequence, without gaps) and, if
    ``with_ids``, ``ids`` (little-endian unsigned 32-bit integers).

    Sequences are packed within each task's rows, so nothing is shuffled.  Null
    texts are empty and consist of their end id; repeated rows are packed each;
    an empty table gives an empty result.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")],
        *[T.StructField("ids", T.BinaryType())] * with_ids])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
        base, out = TaskContext.get().partitionId() << 40, []
        for (doc_id, ids), a, b, sequence, offset in pieces:
            own = ids[ID_BYTES * a:ID_BYTES * b]
            out.append((doc_id, a, b - a, zlib.crc32(own), len(ids) // ID_BYTES, base + sequence, offset, *[own] * with_ids))
        columns = list(zip(*out)) or [[] for _ in arrow]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end = encoder(tokenizer), np.asarray([end_id], "<u4").tobytes()
        packer = Packer(max_tokens, max_segments, max_loss_tokens)
        for batch in slices(batches, "text"):
            prompts = subwords.ids(texts(batch, "prompt")) if prompt else [b""] * batch.num_rows
            for doc_id, head, ids in zip(batch.column("doc_id").to_pylist(), prompts, subwords.ids(texts(batch, "text"))):
                packer.add((doc_id, head + ids + end), len(head) // ID_BYTES, (len(head) + len(ids) + len(end)) // ID_BYTES)
                if len(packer.examples) >= WAITING:
                    yield rows(packer.pack(WAITING // 2))
        yield rows(packer.pack(0))

    chosen = docs.select("doc_id", "text", *[docs[f"`{prompt}`"].alias("prompt")] if prompt else [])
    return chosen.mapInArrow(pack, schema)
