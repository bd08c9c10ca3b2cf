"""Take documents that were delivered in error out of the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlshred.operators.shred import looked_up_by
from xmlshred.session import Stage
from xmlshred.sources.store import TableStore


def withdraw_files(store: TableStore, files: DataFrame) -> None:
    """Remove what only ``files`` (``doc_id``) delivered, as if they had never
    been loaded.

    A root row goes when no other document delivered it, and every other row goes
    with its parent.  Only batches that hold such rows or deliveries are written
    anew, without them; all tables change in one commit.  Documents that are not
    stored, or were withdrawn before, change nothing.

    Every batch must have recorded its deliveries.  Layouts whose roots have values,
    or with unique keys, are refused: there a row of one document can stand for
    that of another."""
    spark, layout, batches = store.spark, store.layout, store.batches()
    known_by = [layout.tables[t] for t in looked_up_by(layout).values()]
    if any(t.parent or t.columns for t in known_by):
        raise ValueError("only rows below roots without values and without unique keys can be withdrawn")
    if not batches:
        return
    deliveries = store.deliveries()
    if deliveries is None:
        raise ValueError("a stored batch has no record of its deliveries")
    stage, files = Stage(spark), files.select("doc_id")
    theirs, others = (deliveries.join(files, "doc_id", how) for how in ("left_semi", "left_anti"))
    removed = {None: stage.put(theirs.join(others, "row_key", "left_anti").select("row_key").distinct(), "roots")}
    touched = {r.batch_id for r in theirs.select("batch_id").distinct().collect()}
    by = {t.name: t.parent_key if t.parent else t.key for t in layout.tables.values()}
    for t in layout.tables.values():
        rows = store.read(t.name, with_batch=True).withColumn("row_key", F.col(by[t.name]))
        gone = stage.put(rows.join(removed[t.parent], "row_key", "left_semi").select(F.col(t.key).alias("row_key"), "batch_id"), t.name)
        touched |= {r.batch_id for r in gone.select("batch_id").distinct().collect()}
        removed[t.name] = gone.select("row_key")
    if not touched:
        return
    old = [batches[b] for b in touched]
    kept = {t.name: store.read(t.name, attempts=old).join(removed[t.name].withColumnRenamed("row_key", t.key), t.key, "left_anti")
            for t in layout.tables.values()}
    store.append(f"withdrawal-{uuid.uuid4().hex}", kept, old, others.where(F.col("batch_id").isin(list(touched))))
