"""Audit trail, per-file summaries, ingest events and load statistics.

Decisions come from a planned load: a row of a passing file is inserted when
it is the first row with its key and the key is not stored yet, otherwise it
is skipped as a duplicate; an element that maps to no table is skipped
without a table.  A failed file emits no row audit, only its failure event.
"""

from __future__ import annotations

import gzip
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlshred.functions.masking import preview
from xmlshred.layout import Table
from xmlshred.plans.load import LoadResult

AUDIT_COLUMNS = ["Timestamp", "File", "Event", "Element", "Table", "NewId", "ParentTable", "ParentId",
                 "FkColumn", "Reason", "Params"]
EVENT_TYPES = ("file-success", "file-failure", "remote-copy")


def _insert_event(t: Table) -> Column:
    """A root row without any value is inserted with the table's defaults."""
    if t.parent:
        return F.lit("insert")
    empty = reduce(Column.__and__, [F.col(c.name).isNull() for c in t.columns], F.lit(True))
    return F.when(empty, "default-row-insert").otherwise("insert")


def audit_counts(res: LoadResult) -> DataFrame:
    """(doc_id, event, table_name, events) for passing files, events > 0.

    Inserts per table equal rows added; skips are the other element rows of
    passing files; skip-no-table counts unknown elements."""
    added = res.rows_added()
    inserts = reduce(DataFrame.unionByName, [
        (res.winners if t.parent else res.new)[t.name].groupBy("doc_id", _insert_event(t).alias("event")).agg(
            F.count(F.lit(1)).alias("events")).select("doc_id", "event", F.lit(t.name).alias("table_name"), "events")
        for t in res.layout.tables.values()])
    elements = reduce(DataFrame.unionByName, [
        res.passing(t).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).select("doc_id", F.lit(t).alias("table_name"), "n")
        for t in res.layout.tables])
    skips = (elements.join(added, ["doc_id", "table_name"], "left")
             .select("doc_id", F.lit("skip").alias("event"), "table_name",
                     (F.col("n") - F.coalesce(F.col("rows_added"), F.lit(0))).alias("events")))
    unknown = res.passing_documents().where("unknown_elements > 0").select(
        "doc_id", F.lit("skip-no-table").alias("event"), F.lit(None).cast("string").alias("table_name"),
        F.col("unknown_elements").cast("bigint").alias("events"))
    return inserts.unionByName(skips).unionByName(unknown).where("events > 0")


def audit_trail(res: LoadResult, load_time: Column | None = None) -> DataFrame:
    """The row-level audit: one row per decision, 11 columns.  Values in
    ``Params`` are previews with person identifiers masked."""
    ts = load_time if load_time is not None else F.current_timestamp()
    files = res.documents.select("doc_id", F.col("file_name" if "file_name" in res.documents.columns else "path").alias("_file"))
    parts = []
    for t in res.layout.tables.values():
        # What the join moves is short: keys as bytes, and values cut to their preview.
        parent = F.unhex(t.parent_key) if t.parent else F.lit(None).cast("binary")
        rows = res.passing(t.name).select("doc_id", "_path", F.unhex(t.key).alias("_key"), parent.alias("_parent"),
                                          _insert_event(t).alias("_insert"), preview(t).alias("Params"))
        winners = res.winners[t.name].select(F.unhex(t.key).alias("_key"), F.col("doc_id").alias("_w_doc"), F.col("_path").alias("_w_path"))
        j = rows.join(winners, "_key", "left")
        inserted = (F.col("_w_doc") == F.col("doc_id")) & (F.col("_w_path") == F.col("_path"))
        event = F.when(inserted, F.col("_insert")).otherwise(F.lit("skip"))
        reason = F.when(inserted, F.lit(None).cast("string")).otherwise(
            F.when(F.col("_w_doc").isNull(), F.lit("already stored")).otherwise(F.lit("duplicate row")))
        parts.append(j.select(
            "doc_id", event.alias("Event"), F.lit(t.element).alias("Element"), F.lit(t.name).alias("Table"),
            F.lower(F.hex("_key")).alias("NewId"), F.lit(t.parent).cast("string").alias("ParentTable"),
            F.lower(F.hex("_parent")).alias("ParentId"),
            F.lit(t.parent_key).cast("string").alias("FkColumn"), reason.alias("Reason"),
            "Params"))
    unknown = res.passing_pieces().select("doc_id", F.explode("skipped").alias("s")).select(
        "doc_id", F.lit("skip-no-table").alias("Event"), F.col("s.element").alias("Element"),
        F.lit(None).cast("string").alias("Table"), F.lit(None).cast("string").alias("NewId"),
        F.col("s.table").alias("ParentTable"), F.lit(None).cast("string").alias("ParentId"),
        F.lit(None).cast("string").alias("FkColumn"), F.lit("no table").alias("Reason"),
        F.lit(None).cast("string").alias("Params"))
    out = reduce(DataFrame.unionByName, parts + [unknown]).join(files, "doc_id")
    return out.select(ts.alias("Timestamp"), F.col("_file").alias("File"), *AUDIT_COLUMNS[2:])


def write_audit_csv(audit: DataFrame, path: str, compressed: bool = False) -> None:
    """CSV in part files, and one header line in a file that sorts before them,
    so that the files in order make one CSV.  Only cells holding a quote, a
    comma, CR or LF are quoted, and quotes inside are doubled.  ``compressed`` files
    in order make one gzip file."""
    (audit.write.mode("overwrite")
     .option("header", False).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path, compression="gzip" if compressed else "none"))
    context = audit.sparkSession.sparkContext
    header = context._jvm.org.apache.hadoop.fs.Path(f"{path}/header.csv{'.gz' if compressed else ''}")
    out = header.getFileSystem(context._jsc.hadoopConfiguration()).create(header)
    names = f"{','.join(audit.columns)}\n".encode()
    out.write(bytearray(gzip.compress(names) if compressed else names))
    out.close()


def read_audit_csv(spark, path: str) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in AUDIT_COLUMNS)
    return spark.read.schema(schema).option("pathGlobFilter", "part-*").option("multiLine", True).option("escape", '"').csv(path)


def by_table_text(rows_added: DataFrame) -> DataFrame:
    """(doc_id, total, by_table): 'A=1; B=2' sorted by table ignoring case."""
    items = F.struct(F.lower("table_name").alias("k"), F.concat("table_name", F.lit("="), F.col("rows_added").cast("string")).alias("s"))
    return rows_added.groupBy("doc_id").agg(
        F.sum("rows_added").alias("total"),
        F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda x: x["s"]), "; ").alias("by_table"))


def file_summary(res: LoadResult) -> DataFrame:
    """Per passing file: rows inserted in total and per table as text."""
    docs = res.outcomes().where("status = 'imported'").select("doc_id")
    s = by_table_text(res.rows_added())
    return docs.join(s, "doc_id", "left").select(
        "doc_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("by_table", F.lit("")).alias("by_table"))


def ingest_events(res: LoadResult) -> DataFrame:
    """One outcome event per file: success with rows and rows per table, or
    failure with its error."""
    out = res.outcomes()
    per = res.rows_added().groupBy("doc_id").agg(
        F.sum("rows_added").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "rows_added"))).alias("_by"))
    ok = F.col("status") == "imported"
    empty = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    name = "file_name" if "file_name" in out.columns else "path"
    return out.join(per, "doc_id", "left").select(
        "doc_id", F.when(ok, "file-success").otherwise("file-failure").alias("type"), F.col(name).alias("file"),
        F.when(ok, F.coalesce("_total", F.lit(0))).cast("bigint").alias("total_rows"),
        F.when(ok, F.coalesce("_by", empty)).alias("by_table"),
        F.when(~ok, F.col("error")).alias("error"))


# ---------------------------------------------------------------- events

def events_by_table_map(by_table: Column) -> Column:
    """array<struct<table_name, rows>> to a map; equal names are summed,
    names that differ in case stay separate."""
    names = F.array_distinct(F.transform(by_table, lambda x: x["table_name"]))
    sums = F.transform(names, lambda k: F.aggregate(
        F.filter(by_table, lambda x: x["table_name"] == k), F.lit(0).cast("bigint"), lambda a, x: a + x["rows"]))
    return F.map_from_arrays(names, sums)


def stats_parts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partial aggregates behind the statistics: per event type, and per
    table (case-folded) over successes.  Both are small (one row per type or
    table) and can be merged across batches."""
    e = events.where(F.col("type").isin(*EVENT_TYPES))
    by_type = e.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("type") == "file-success", F.col("total_rows"))).alias("rows"),
        F.max("ts").alias("last_ts"))
    tables = (e.where(F.col("type") == "file-success")
              .select("ts", "event_id", F.explode("by_table").alias("b"))
              .groupBy(F.lower("b.table_name").alias("k"))
              .agg(F.sum("b.rows").alias("rows"),
                   F.min(F.struct("ts", "event_id", F.col("b.table_name").alias("name"))).alias("first")))
    return by_type, tables


def stats_from_parts(by_type: DataFrame, tables: DataFrame) -> DataFrame:
    """Fold the partial aggregates into the single statistics row."""
    def n(t):
        return F.sum(F.when(F.col("type") == t, F.col("n")))

    def last(t):
        return F.max(F.when(F.col("type") == t, F.col("last_ts")))

    a = by_type.groupBy().agg(
        (F.coalesce(n("file-success"), F.lit(0)) + F.coalesce(n("file-failure"), F.lit(0))).cast("bigint").alias("total_files"),
        F.coalesce(n("file-success"), F.lit(0)).cast("bigint").alias("success_files"),
        F.coalesce(n("file-failure"), F.lit(0)).cast("bigint").alias("failed_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(n("remote-copy"), F.lit(0)).cast("bigint").alias("remote_copies"),
        last("file-success").alias("last_success_at"), last("file-failure").alias("last_failure_at"),
        last("remote-copy").alias("last_remote_copy_at"))
    empty = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    b = tables.groupBy().agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("first.name"), F.col("rows").cast("bigint")))).alias("per_table"))
    cols = ["total_files", "success_files", "failed_files", "total_rows", "per_table", "remote_copies",
            "last_success_at", "last_failure_at", "last_remote_copy_at"]
    a2 = a.withColumn("per_table", F.lit(None).cast(T.MapType(T.StringType(), T.LongType()))).withColumn("_part", F.lit(0))
    b2 = b.select(*[F.lit(None).cast(a.schema[c].dataType).alias(c) for c in a.columns], "per_table").withColumn("_part", F.lit(1))
    u = a2.unionByName(b2)
    out = u.groupBy().agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    return out.select(*[F.coalesce(F.col(c), empty).alias(c) if c == "per_table" else F.col(c) for c in cols])


def stored_stats(spark, folder: str) -> DataFrame:
    """The statistics of all batches whose ``stats_parts`` lie in ``folder``, as
    ``by_type`` and ``by_table``; a batch counts once, as it was last written."""
    by_type, tables = (spark.read.parquet(f"{folder}/{name}") for name in ("by_type", "by_table"))
    return stats_from_parts(by_type.drop("batch_id"), tables.groupBy("k").agg(F.sum("rows").alias("rows"), F.min("first").alias("first")))


def ingest_stats(events: DataFrame) -> DataFrame:
    """Statistics of an event log: files, successes, failures, rows overall
    and per table (from successes; names folded by case, named as first
    seen), remote copies and the latest time of each event type."""
    return stats_from_parts(*stats_parts(events))


def file_outcome_history(events: DataFrame) -> DataFrame:
    """Per file: attempts, successes, failures and the latest outcome."""
    e = events.where(F.col("type").isin("file-success", "file-failure") & F.col("file").isNotNull())
    return e.groupBy("file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("type") == "file-success").alias("successes"),
        F.count_if(F.col("type") == "file-failure").alias("failures"),
        F.max_by("type", F.struct("ts", "event_id")).alias("last_type"),
        F.max("ts").alias("last_ts"))


def event_json_objects(events: DataFrame) -> DataFrame:
    """Events shaped as the JSON objects of the event log (absent fields are
    left out on write): ts and type always; file-success adds file,
    totalRows, durationMs, byTable; file-failure file and error; remote-copy
    source and dest; other types keep ts and type only."""
    t = F.col("type")
    succ, fail, copy = t == "file-success", t == "file-failure", t == "remote-copy"
    return events.select(
        "ts", "type",
        F.when(succ | fail, F.col("file")).alias("file"),
        F.when(succ, F.col("total_rows")).alias("totalRows"),
        F.when(succ, F.col("duration_ms")).alias("durationMs"),
        F.when(succ, events_by_table_map(F.col("by_table"))).alias("byTable"),
        F.when(fail, F.col("error")).alias("error"),
        F.when(copy, F.col("source")).alias("source"),
        F.when(copy, F.col("dest")).alias("dest"))


def read_event_json(spark, path: str, ts_type: T.DataType) -> DataFrame:
    schema = T.StructType([
        T.StructField("ts", ts_type), T.StructField("type", T.StringType()),
        T.StructField("file", T.StringType()), T.StructField("totalRows", T.LongType()),
        T.StructField("durationMs", T.LongType()),
        T.StructField("byTable", T.MapType(T.StringType(), T.LongType())),
        T.StructField("error", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("dest", T.StringType())])
    df = spark.read.schema(schema).json(path)
    return df.select("ts", "type", "file", F.col("totalRows").alias("total_rows"),
                     F.col("durationMs").alias("duration_ms"), F.col("byTable").alias("by_table"),
                     "error", "source", "dest")
