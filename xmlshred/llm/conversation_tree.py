"""The tree of conversation beginnings, with sums over every subtree.

Conversations that start with the same turns share them: a node of depth d
stands for one sequence of d turns.  What a cache of such beginnings would save
below a node is a sum over its subtree, which may be as deep as the longest
conversation and as wide as all of them.

The sums are rolled up by centroid decomposition.  A component of the tree that
is too large for a task is split at its centroid, the deepest node with half of
the component's rows below it.  The total of what hangs below is added to each
node on the way from the centroid to the component's top, and the parts, none
larger than half, go on by themselves.  So a tree of any shape takes as many
steps as its size can be halved; parts that fit in a task are summed up there.

A node's size counts the rows of all its conversations, which needs no roll-up.
The way up from a node can be read from the turns of any conversation that goes
through it, so no step follows edges one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stage

BLOCK = 4096  # turns of one conversation whose hashes a task adds up in order
TASK_ROWS = 4096
SUMS = ["leaves", "saved"]


def numbered_turns(turns: DataFrame, stage: Stage) -> DataFrame:
    """``conv_id``, ``position`` (1, 2, ... in the conversation), ``role`` and
    ``text`` for each row of ``turns`` (columns conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; rows that share a turn by
    role and text.  Null roles and texts are empty; rows without conv_id are
    left out.  A long conversation is spread over tasks: each counts its own
    part, and the counts of the parts before are added."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    first = F.col("turn").asc_nulls_first()
    dealt = rows.repartitionByRange("conv_id", first, "role", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", first, "role", "text")
    placed = stage.put(dealt.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("place")), "placed-turns")
    part = F.shiftright("place", 33).alias("part")
    parts = placed.groupBy("conv_id", part).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("conv_id", "part", (before - F.col("first") + 1).alias("offset"))
    return placed.withColumn("part", part).join(offsets, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") + F.col("offset")).alias("position"), "role", "text")


def _node(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(" ", depth, *sums))


def _beginnings(numbered: DataFrame, conversations: DataFrame, stage: Stage) -> DataFrame:
    """A row for each conversation and depth, 0 included: ``node``, a hash of the
    turns so far, the node's ``parent``, the ``size`` of its last text in bytes,
    and ``rest``, the number of rows from here to the conversation's end.

    Each turn is hashed with its position, so that a sequence has the sum of
    the hashes of its turns.  Sums of blocks are put together afterwards."""
    block = F.floor((F.col("position") - 1) / BLOCK).alias("block")
    own = {k: F.xxhash64(F.lit(k), "position", "role", "text").cast("decimal(20,0)") for k in ("a", "b")}
    hashed = numbered.select("conv_id", "position", block, F.octet_length("text").cast("long").alias("size"), *[h.alias(f"own_{k}") for k, h in own.items()])
    hashed = stage.put(hashed, "hashed-turns")
    inside = Window.partitionBy("conv_id", "block").orderBy("position")
    blocks = hashed.groupBy("conv_id", "block").agg(F.sum("own_a").alias("a"), F.sum("own_b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.sum(k).over(earlier).alias(f"before_{k}") for k in own]).where("block > 0")
    lengths = conversations.join(hashed.groupBy("conv_id").agg(F.max("position").alias("length")), "conv_id", "left")
    lengths = lengths.select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    total = {k: (F.sum(f"own_{k}").over(inside) + F.coalesce(f"before_{k}", F.lit(0))).cast("decimal(38,0)") for k in own}
    summed = hashed.join(blocks, ["conv_id", "block"], "left").select("*", *[t.alias(k) for k, t in total.items()])
    zero = F.lit(0).cast("decimal(38,0)")
    parent = _node(F.col("position") - 1, *[(F.col(k) - F.col(f"own_{k}")).cast("decimal(38,0)") for k in own])
    rows = summed.join(lengths, "conv_id").select(
        "conv_id", F.col("position").alias("depth"), _node(F.col("position"), F.col("a"), F.col("b")).alias("node"), parent.alias("parent"),
        "size", (F.col("length") - F.col("position")).alias("rest"))
    roots = lengths.select("conv_id", F.lit(0).cast("long"), _node(F.lit(0), zero, zero), F.lit(None).cast("string"), F.lit(0).cast("long"), "length")
    return stage.put(rows.union(roots), "beginnings")


def _endings(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids,
    ascending and parted by commas.  Ids stream through a task in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if at != node:
                    done += [(node, sha.hexdigest())] if node else []
                    node, sha = at, hashlib.sha256(str(conv_id).encode())
                else:
                    sha.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], names=["node", "ends"])
        last = [(node, sha.hexdigest())] if node else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in last], pa.string()) for k in (0, 1)], names=["node", "ends"])

    return rows.where("rest = 0").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node string, ends string")


def _split(nodes: DataFrame, big: DataFrame, ways: DataFrame, stage: Stage, step: int) -> DataFrame:
    """Split each component in ``big`` at its centroid."""
    top = ["top_id", "top_depth"]
    inside = nodes.join(big, top)
    centroids = inside.where("2 * weight >= total").groupBy(*top).agg(F.min_by(F.struct("conv_id", "depth", "weight"), "weight").alias("x"))
    centroids = stage.put(centroids.select(*top, F.col("x.conv_id").alias("x_id"), F.col("x.depth").alias("x_depth"), F.col("x.weight").alias("x_weight")), f"centroids-{step}")
    # The node just below the centroid on the way to each node tells whether and where that one hangs below.
    below = ways.select(F.col("member").alias("conv_id"), (F.col("depth") - 1).alias("x_depth"), F.col("node_id").alias("next_id"), F.col("parent_id").alias("x_id"))
    found = inside.drop("total").join(centroids, top).join(below, ["conv_id", "x_depth", "x_id"], "left")
    hangs = (F.col("depth") > F.col("x_depth")) & F.col("next_id").isNotNull()
    is_x = (F.col("conv_id") == F.col("x_id")) & (F.col("depth") == F.col("x_depth"))
    labelled = stage.put(found.select("*", hangs.alias("hangs"), is_x.alias("is_x")), f"labelled-{step}")
    totals = labelled.where("hangs OR is_x").groupBy(*top).agg(*[F.sum(c).alias(f"x_{c}") for c in SUMS])
    up = centroids.join(ways, (F.col("member") == F.col("x_id")) & (F.col("depth") >= F.col("top_depth")) & (F.col("depth") <= F.col("x_depth")))
    up = up.join(totals, top).select(F.col("node_id").alias("conv_id"), "depth", F.col("x_weight").alias("gone"), *[f"x_{c}" for c in SUMS])
    new = labelled.join(up, ["conv_id", "depth"], "left")
    added = lambda c: (F.col(f"add_{c}") + F.coalesce(f"x_{c}", F.lit(0))).alias(f"add_{c}")
    return new.select(
        "conv_id", "depth", "parent_id", (F.col("weight") - F.when(~F.col("is_x"), F.coalesce("gone", F.lit(0))).otherwise(0)).alias("weight"),
        F.when(F.col("hangs"), F.col("next_id")).otherwise(F.col("top_id")).alias("top_id"),
        F.when(F.col("is_x"), -1).when(F.col("hangs"), F.col("x_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        *SUMS, *[added(c) for c in SUMS])


def _sum_parts(nodes: DataFrame) -> DataFrame:
    """The sums over every subtree, once each component fits in a task."""
    def add_up(rows: list[dict]) -> pa.RecordBatch:
        found = {(r["conv_id"], r["depth"]): r for r in rows}
        for r in sorted(rows, key=lambda r: -r["depth"]):
            above = found.get((r["parent_id"], r["depth"] - 1))
            if above and (above["top_id"], above["top_depth"]) == (r["top_id"], r["top_depth"]):
                for c in SUMS:
                    above[c] += r[c]
        return pa.RecordBatch.from_arrays([
            pa.array([r["conv_id"] for r in rows], key), pa.array([r["depth"] for r in rows], pa.int64()),
            *[pa.array([r[c] + r[f"add_{c}"] for r in rows], pa.int64()) for c in SUMS]], names=["conv_id", "depth", *SUMS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if len(rows) >= TASK_ROWS and (r["top_id"], r["top_depth"]) != (rows[-1]["top_id"], rows[-1]["top_depth"]):
                    yield add_up(rows)
                    rows = []
                rows.append(r)
        yield add_up(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    key, name = to_arrow_type(nodes.schema["conv_id"].dataType), nodes.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {name}, depth long, {', '.join(f'{c} long' for c in SUMS)}"
    parts = nodes.where("top_depth >= 0").repartition("top_id", "top_depth").sortWithinPartitions("top_id", "top_depth").mapInArrow(run, schema)
    return parts.union(nodes.where("top_depth < 0").select("conv_id", "depth", *[f"add_{c}" for c in SUMS]))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """A row for each different sequence of first turns in ``turns`` (columns
    conv_id, turn, role, text), the empty one included.

    ``conversations`` (column conv_id) adds conversations without turns.  A
    node is named by ``conv_id``, the smallest conversation that starts with it,
    and ``depth``.  ``parent_conv_id`` names its parent (null for the root),
    ``n_convs`` counts the conversations that start with it, ``n_children`` and
    ``n_leaves`` its children and the childless nodes in its subtree.
    ``saved_tokens`` sums up, over its subtree, the bytes of each node's last
    text for every conversation but one.  ``ends_sha256`` is the digest of the
    ids of the conversations that end there, ascending and parted by commas.

    Order, ties and nulls are those of ``numbered_turns``.  Equal conversations
    share all nodes; an empty table gives an empty result.  Components of over
    ``task_rows`` rows are split."""
    stage = Stage(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    rows = _beginnings(numbered_turns(turns, stage), ids.where("conv_id IS NOT NULL").distinct(), stage)
    nodes = rows.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("rest") + 1).alias("weight"), F.max("size").alias("size"))
    nodes = stage.put(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left").join(_endings(rows), "node", "left")
    nodes = stage.put(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "named-nodes")
    ways = stage.put(rows.select("node", F.col("conv_id").alias("member")).join(nodes.select("node", "depth", F.col("conv_id").alias("node_id"), "parent_id"), "node").drop("node"), "ways")

    root = nodes.agg(F.min("conv_id")).first()[0]
    saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    parts = nodes.select("conv_id", "depth", "parent_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"), saved)
    parts = stage.put(parts.select(
        "conv_id", "depth", "parent_id", "weight", F.lit(root).cast(nodes.schema["conv_id"].dataType).alias("top_id"),
        F.lit(0).cast("long").alias("top_depth"), *SUMS, *[F.lit(0).cast("long").alias(f"add_{c}") for c in SUMS]), "parts-0")
    step = 0
    while True:
        tops = parts.where("conv_id = top_id AND depth = top_depth").where(F.col("weight") > task_rows)
        big = tops.select("top_id", "top_depth", F.col("weight").alias("total"))
        if big.isEmpty():
            break
        step += 1
        parts = stage.put(_split(parts, big, ways, stage, step).union(parts.join(big, ["top_id", "top_depth"], "left_anti").select(parts.columns)), f"parts-{step}")
    sums = _sum_parts(parts).select("conv_id", "depth", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return nodes.join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
