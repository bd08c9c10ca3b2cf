"""Files of token ids in byte planes, with a chunk index.

Documents are encoded in ascending order of their id, and each range of
documents becomes a row of *segments*.  A segment holds the ids of whole
documents: they are cut into blocks of a fixed number of ids, each block is
transposed into its four byte planes (all lowest bytes, then all second bytes
and so on), and each plane is compressed with zstandard.  High planes are
nearly constant and shrink to a few bytes.

The segments are stored as Parquet, so Spark's writer commits them, a lost
task is simply written again, and any store that Spark reads will do.  Beside
the planes a segment has its index: the documents with their lengths, and the
byte length of each compressed plane, so a reader can go to one block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_rows import slices, texts
from .subwords import encoder

BLOCK_IDS = 1 << 16
PLANES = 4


def to_planes(ids: bytes, level: int = 1) -> tuple[bytes, list[int]]:
    """The compressed planes of little-endian 32-bit ``ids``, one after the
    other, and the length of each."""
    squeeze, planes = zstandard.ZstdCompressor(level=level), []
    for at in range(0, len(ids), BLOCK_IDS * PLANES):
        block = np.frombuffer(ids[at:at + BLOCK_IDS * PLANES], np.uint8).reshape(-1, PLANES)
        planes += [squeeze.compress(np.ascontiguousarray(block[:, k])) for k in range(PLANES)]
    return b"".join(planes), [len(p) for p in planes]


def from_planes(planes: bytes, lengths: list[int]) -> bytes:
    """The ids that ``to_planes`` was given."""
    expand, at, blocks = zstandard.ZstdDecompressor(), 0, []
    for k in range(0, len(lengths), PLANES):
        columns = []
        for n in lengths[k:k + PLANES]:
            columns.append(np.frombuffer(expand.decompress(planes[at:at + n]), np.uint8))
            at += n
        blocks.append(np.stack(columns, axis=1).tobytes())
    return b"".join(blocks)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every text of ``docs`` (columns doc_id, text), each
    followed by ``end_id``, to a new ``folder`` in ascending order of doc_id.

    A null text is empty and leaves its end id alone; a null doc_id sorts
    first; rows that share a doc_id follow each other in order of their text.
    An empty table writes files without segments.
    """
    key = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(key)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("plane_lengths", T.ArrayType(T.IntegerType())), T.StructField("planes", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end, first = encoder(tokenizer), np.asarray([end_id], "<u4").tobytes(), 0
        for batch in slices(batches, "text"):
            ids = [x + end for x in subwords.ids(texts(batch, "text"))]
            lengths = [len(x) // PLANES for x in ids]
            planes, plane_lengths = to_planes(b"".join(ids))
            row = {"part": TaskContext.get().partitionId(), "first": first, "n_ids": sum(lengths),
                   "doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths,
                   "plane_lengths": plane_lengths, "planes": planes}
            first += row["n_ids"]
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """A row for each document in ``folder``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and, if ``with_ids``,
    ``ids`` (little-endian unsigned 32-bit integers).

    Only one number for each written part is summed up in order; the ids are
    read and expanded where their segments lie."""
    segments = spark.read.parquet(folder)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select(F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("doc_id", segments.schema["doc_ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        *[T.StructField("ids", T.BinaryType())] * with_ids])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                s = {c: batch.column(c)[k] for c in batch.schema.names}
                lengths = np.asarray(s["lengths"].as_py(), np.int64)
                ids = from_planes(s["planes"].as_py(), s["plane_lengths"].as_py())
                ends = np.cumsum(lengths)
                own = [ids[PLANES * a:PLANES * b] for a, b in zip(ends - lengths, ends)]
                columns = [pa.array([s["part"].as_py()] * len(own), pa.int32()), s["doc_ids"].values,
                           pa.array(ends - lengths + s["first"].as_py()), pa.array(lengths),
                           pa.array([zlib.crc32(x) for x in own], pa.int64()), *[pa.array(own, pa.binary())] * with_ids]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    read = segments.mapInArrow(decode, schema).join(before, F.col("part") == F.col("of_part"))
    return read.withColumn("start", F.col("start") + F.col("before")).drop("part", "of_part", "before")
