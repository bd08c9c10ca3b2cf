"""First-wins deduplication of rows that have several unique keys.

Loaded one after the other, a row is stored unless a stored row already has one
of its keys.  A skipped row leaves nothing behind, so whether a row is stored
depends on the rows before it, which depend on the rows before them.  The
decisions are taken in rounds over all rows at once: a row that comes first
among the undecided ones in each of its keys is stored, and the rows that share
a key with it are skipped.  Once the undecided rows fit in a task, they are
decided there one after the other, which ends long chains of conflicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlshred.session import Stage

TASK_ROWS = 100_000


def _one_by_one(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that are stored when ``rows`` are taken in order."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, str]] = set()
        for batch in batches:
            stored = []
            for values in zip(*[batch.column(k).to_pylist() for k in keys]):
                own = {(k, v) for k, v in zip(keys, values) if v is not None}
                stored.append(own.isdisjoint(seen))
                if stored[-1]:
                    seen |= own
            yield batch.filter(pa.array(stored, pa.bool_()))

    return rows.coalesce(1).sortWithinPartitions("at").mapInArrow(take, rows.schema)


def stored_rows(rows: DataFrame, keys: list[str], stage: Stage, task_rows: int = TASK_ROWS) -> DataFrame:
    """The ``rows`` that a load in the order of column ``at`` stores.  Each of
    ``keys`` is a column; a null key shares nothing."""
    undecided, stored, step = stage.put(rows, "undecided-0"), [], 0
    while undecided.count() > task_rows:
        step += 1
        marked, first = undecided, F.lit(True)
        for k in keys:
            least = undecided.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("at").alias(f"first_{k}"))
            marked = marked.join(least, k, "left")
            first = first & (F.col(k).isNull() | (F.col("at") == F.col(f"first_{k}")))
        marked = stage.put(marked.select(*rows.columns, first.alias("stored")), f"marked-{step}")
        new = marked.where("stored").drop("stored")
        stored.append(new)
        rest = marked.where("NOT stored").drop("stored")
        for k in keys:
            rest = rest.join(new.where(F.col(k).isNotNull()).select(k), k, "left_anti")
        undecided = stage.put(rest.select(*rows.columns), f"undecided-{step}")
    return stage.put(reduce(DataFrame.unionByName, [*stored, _one_by_one(undecided, keys)]), "stored")


def surviving_rows(rows: DataFrame, keys: list[str], stage: Stage, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each row of ``rows`` with ``matched_by``, the first of ``keys`` in which a
    stored row comes before it (null if it is stored itself), and ``kept``, the
    values of the stored row that it joins, its own if stored."""
    names = [c for c in rows.columns if c not in keys]
    stored = stored_rows(rows, keys, stage, task_rows)
    found, matched, kept = rows, F.lit(None).cast("string"), F.struct(*names)
    for k in reversed(keys):
        own = stored.where(F.col(k).isNotNull()).select(k, F.struct(*names).alias(f"by_{k}"))
        found = found.join(own, k, "left")
        earlier = F.coalesce(F.col(f"by_{k}.at") < F.col("at"), F.lit(False))
        matched, kept = F.when(earlier, k).otherwise(matched), F.when(earlier, F.col(f"by_{k}")).otherwise(kept)
    return found.select(*rows.columns, matched.alias("matched_by"), kept.alias("kept"))
