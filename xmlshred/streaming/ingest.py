"""Continuous ingest with Structured Streaming.

* ``ingest_files``: a file stream of documents (read with a given schema)
  whose every micro-batch is loaded onto the stored tables with
  ``foreachBatch``.  The stream's checkpoint records which files were
  consumed; each batch's rows are appended under the batch id and committed
  last, and a batch is deduplicated against everything stored except
  itself, so a replayed batch adds nothing and a restart resumes where the
  checkpoint stopped.
* ``running_stats``: the load statistics of an event-log stream, kept as two
  stateful streaming aggregations (per event type and per table) whose state
  lives in the checkpoint; every event counts once however batches fall.

The two ``stream_*`` jobs replay a table as arriving files in two phases,
stopping and restarting the stream in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlshred.layout import Layout
from xmlshred.operators import audit
from xmlshred.operators.typing import LoadOptions
from xmlshred.plans import views
from xmlshred.plans.load import load, prepare, write_outcomes
from xmlshred.plans.requisition import requisition_layout
from xmlshred.session import Stage
from xmlshred.sources.files import inbound_documents
from xmlshred.sources.store import TableStore


def ingest_files(spark: SparkSession, source: str, schema, layout: Layout, store: TableStore,
                 checkpoint: str, outcomes_dir: str, opts: LoadOptions = LoadOptions(),
                 files_per_batch: int = 2, select_docs=inbound_documents) -> None:
    """Load every file that has arrived in ``source`` (available-now trigger),
    one micro-batch at a time; returns when the backlog is consumed."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        stage = Stage(spark)
        checked = prepare(select_docs(batch), layout, opts, stage)
        res = load(checked, layout, opts, store, exclude_batch=bid)
        write_outcomes(res, f"{outcomes_dir}/batch_id={bid}")
        store.append(bid, res.tables())
        stage.cleanup()

    q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
         .writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _arrive(df: DataFrame, folder: str, order: list[str], files: int) -> None:
    """Write rows as new files of a folder, each file a contiguous range of
    ``order`` (a stand-in for files landing over time)."""
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("append").parquet(folder)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents in (mtime, path) order in two phases with a stop
    and restart between them; return stored row counts per table."""
    docs = spark.read.parquet(f"{data_dir}/xml_docs.parquet")
    layout = requisition_layout(spark, data_dir)
    stage = Stage(spark)
    source, ckpt = stage.path("source"), stage.path("checkpoint")
    store = TableStore(spark, stage.path("tables"), layout)
    split = docs.agg(F.percentile_approx("mtime", 0.5)).first()[0]
    _arrive(docs.where(F.col("mtime") <= F.lit(split)), source, ["mtime", "path"], 3)
    ingest_files(spark, source, docs.schema, layout, store, ckpt, stage.path("outcomes"))
    _arrive(docs.where(F.col("mtime") > F.lit(split)), source, ["mtime", "path"], 3)
    ingest_files(spark, source, docs.schema, layout, store, ckpt, stage.path("outcomes"))
    counts = views.table_row_counts({t: store.read(t) for t in layout.tables}, layout)
    return counts.select(F.col("T").alias("table_name"), F.col("C").alias("rows"))


def running_stats(spark: SparkSession, source: str, schema, checkpoint: str, out: str) -> None:
    """Update the running per-type and per-table totals from all events that
    have arrived in ``source``."""
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    by_type, tables = audit.stats_parts(events)
    for name, agg in (("by_type", by_type), ("tables", tables)):
        def write(batch: DataFrame, batch_id: int, name=name) -> None:
            batch.write.mode("overwrite").parquet(f"{out}/{name}")

        q = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
        q.awaitTermination()


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the event log read as a stream in event-id order, in
    two phases with a restart; equal to the batch statistics."""
    log = spark.read.parquet(f"{data_dir}/ingest_log.parquet")
    stage = Stage(spark)
    source, ckpt, out = stage.path("source"), stage.path("checkpoint"), stage.path("totals")
    split = log.agg(F.percentile_approx("event_id", 0.5)).first()[0]
    _arrive(log.where(F.col("event_id") <= split), source, ["event_id"], 3)
    running_stats(spark, source, log.schema, ckpt, out)
    _arrive(log.where(F.col("event_id") > split), source, ["event_id"], 3)
    running_stats(spark, source, log.schema, ckpt, out)
    return audit.stats_from_parts(spark.read.parquet(f"{out}/by_type"), spark.read.parquet(f"{out}/tables"))
