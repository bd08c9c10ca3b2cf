"""Near duplicates by MinHash bands, odd sketches and exact confirmation.

1. Each text becomes a set of word shingles.  Texts with equal sets form a
   class with one representative, so copies cost nothing further on.
2. Representatives that agree in a band of MinHash values share a bucket.
   Each is compared with the hub of its bucket, the member that meets the most
   others over all its buckets, and the links give groups.  Among copies that
   were each edited in their own way, that is the text they were made from.
3. Only members of a bucket that are still in different groups are compared
   with each other.  Their odd sketches decide within the join which pairs are
   worth reading; a bucket of near copies is one group by then and is skipped.
4. Every link is confirmed on the full shingle sets.

A pair at the least similarity of 75 % shares a band with a chance of all but
5 in a million, and the sketches' limit lies four standard deviations beyond
it.  Nothing is capped: a bucket of any size is compared in full, as
far as its members are not linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Stage
from .arrow_rows import slices, texts
from .shingles import BANDS, ROWS, SKETCH_BITS, VALUES, band_keys, minhash, odd_sketch, shingle_set, similar

LEAST_PERCENT = 75
# Sets that share 75 % differ in 256 of 1024 values, which leaves 403 odd bits, give or take 20.
MOST_ODD_BITS = 483
PARTS = [f"s{k}" for k in range(SKETCH_BITS // 64)]
CHUNKS = 64


def _prints(docs: DataFrame) -> DataFrame:
    """For each text: size and two 64-bit hashes of its shingle set, and its
    band keys."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(t) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(s * s) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
                pa.array([band_keys(minhash(s)) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        summarise, f"doc_id {key}, n_shingles long, set_a long, set_b long, bands array<long>")


def _sketches(docs: DataFrame) -> DataFrame:
    """The band keys and the odd sketch of each text, 64 bits to a column: the
    join that compares sketches then compiles to a few instructions for each."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = [minhash(shingle_set(t), VALUES) for t in texts(batch, "text")]
            keys = pa.array([band_keys(v[:BANDS * ROWS]) for v in values], pa.list_(pa.int64()))
            bits = np.array([odd_sketch(v) for v in values]).reshape(-1, len(PARTS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), keys, *map(pa.array, bits.T)], names=["doc_id", "bands", *PARTS])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, ", ".join([f"doc_id {key}", "bands array<long>", *[f"{s} long" for s in PARTS]]))


def _confirmed(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The ``pairs`` (doc, hub) whose texts are similar.

    The documents of a hub are dealt out in chunks, each led by the hub's own
    text, and stream past it: a task holds two texts at a time, and a hub with
    many documents spreads over many tasks."""
    dealt = pairs.withColumn("chunk", F.pmod(F.xxhash64("doc"), F.lit(CHUNKS)))
    hubs = dealt.select("hub", "chunk").distinct().join(found, F.col("hub") == F.col("doc_id")).select(
        "hub", "chunk", F.lit(None).cast(pairs.schema["doc"].dataType).alias("doc"), "text")
    rows = dealt.join(found, F.col("doc") == F.col("doc_id")).select("hub", "chunk", "doc", "text").unionByName(hubs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, leaders = None, []
        for batch in slices(batches, "text"):
            linked = []
            for at, chunk, doc, text in zip(*[batch.column(c).to_pylist() for c in ("hub", "chunk", "doc")], texts(batch, "text")):
                if doc is None:
                    leaders = leaders if hub == (at, chunk) else []
                    hub = (at, chunk)
                    leaders.append(shingle_set(text))
                elif any(similar(x, own, LEAST_PERCENT) for own in [shingle_set(text)] for x in leaders):
                    linked.append((doc, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in linked], batch.column("hub").type) for k in (0, 1)], names=["doc", "hub"])

    key = pairs.schema["doc"].dataType.simpleString()
    ordered = rows.repartition("hub", "chunk").sortWithinPartitions("hub", "chunk", F.col("doc").asc_nulls_first())
    return ordered.mapInArrow(compare, f"doc {key}, hub {key}").distinct()


def components(links: DataFrame, stage: Stage, name: str) -> DataFrame:
    """``doc`` and ``group`` (the smallest doc it is connected with) for every
    doc in ``links`` (doc, hub).

    In each step a doc takes the smallest group among itself and its
    neighbours, then that group's own group.  Each step is written out, so a
    lost executor never repeats the steps before."""
    edges = stage.put(links.select("doc", "hub").union(links.select("hub", "doc")).distinct(), f"{name}-edges")
    groups, step = edges.groupBy("doc").agg(F.least("doc", F.min("hub")).alias("group")), 0
    groups = stage.put(groups, f"{name}-0")
    while True:
        near = edges.join(groups.select(F.col("doc").alias("hub"), "group"), "hub").select("doc", "group")
        low = near.union(groups.select("doc", "group")).groupBy("doc").agg(F.min("group").alias("low"))
        jump = groups.select(F.col("doc").alias("low"), F.col("group").alias("lower"))
        step += 1
        new = stage.put(low.join(jump, "low").select("doc", F.least("low", "lower").alias("group")), f"{name}-{step}")
        if new.join(groups, ["doc", "group"], "left_anti").isEmpty():
            return new
        groups = new


def _close(a: str, b: str) -> Column:
    """Whether the sketches of the rows named ``a`` and ``b`` can be those of similar texts."""
    return reduce(add, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in PARTS]) <= MOST_ODD_BITS


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that can
    be reached over links) and ``kept`` (whether that is the row's own) for each
    row of ``docs`` (columns doc_id, text).

    Texts are linked when they share at least 75 % of their different five-word
    shingles; one to four words make one shingle.  Null texts and texts without
    words are linked with nothing.  Rows that share a doc_id are one document: a
    link of one holds for all.  A row without doc_id stands alone and is kept.
    An empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession)
    prints = stage.put(_prints(docs), "prints")
    usable = prints.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stage.put(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "classes")
    firsts = usable.join(classes.select(F.col("first").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi")
    seats = firsts.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    sizes = seats.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stage.put(seats.join(sizes, "bucket").withColumnRenamed("doc_id", "doc"), "shared")
    met = shared.groupBy("doc").agg(F.sum("size").alias("met"))
    hubs = shared.join(met, "doc").groupBy("bucket").agg(F.max(F.struct("met", "doc")).alias("top")).select("bucket", F.col("top.doc").alias("hub"))
    members = stage.put(shared.join(hubs, "bucket").select("bucket", "doc", "hub"), "members")
    found = members.select(F.col("doc").alias("doc_id")).distinct()
    found_texts = stage.put(docs.select("doc_id", "text").join(found, "doc_id", "left_semi"), "texts")
    sketches = stage.put(_sketches(found_texts), "sketches")

    pairs = members.where("doc != hub").select("doc", "hub").distinct()
    pairs = pairs.join(sketches.alias("a"), F.col("doc") == F.col("a.doc_id")).join(sketches.alias("b"), F.col("hub") == F.col("b.doc_id"))
    pairs = pairs.where(_close("a", "b")).select("doc", "hub").distinct()
    links = stage.put(_confirmed(pairs, found_texts), "links")

    # Rows that share a doc_id have a class each; the first of each class links them.
    same = usable.join(classes, ["set_a", "set_b"]).where("doc_id != first").select(F.col("doc_id").alias("doc"), F.col("first").alias("hub"))
    groups = components(links, stage, "groups")
    placed = members.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    apart = stage.put(placed.join(split, "bucket", "left_semi").join(sketches.withColumnRenamed("doc_id", "doc"), "doc"), "apart")
    a, b = apart.alias("a"), apart.alias("b")
    # A pair may share many buckets; only the first of them gives the pair.
    first_shared = F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.bucket")
    more = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.doc") > F.col("b.doc")) & (F.col("a.group") != F.col("b.group"))
                  & (F.col("a.doc") != F.col("a.hub")) & (F.col("b.doc") != F.col("b.hub")) & _close("a", "b") & first_shared)
    late = stage.put(_confirmed(more.select(F.col("a.doc").alias("doc"), F.col("b.doc").alias("hub")).distinct(), found_texts), "late-links")
    joined = components(groups.select("doc", F.col("group").alias("hub")).union(late).union(same.distinct()), stage, "all")
    return prints.join(joined, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"),
        F.coalesce(F.col("group") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with
    the smallest doc_id."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
