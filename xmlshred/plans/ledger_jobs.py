"""Jobs over the file ledger, remote listings and the ingest event log.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``file_ledger``,
``remote_listings``, ``history_lines``, ``ingest_log`` and ``xml_docs``.
Jobs that change the ledger write a new version of it to ``ledger_dir``, where
the next job with that folder reads it.  Without one they start from the table
``file_ledger`` and write below the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlshred.operators import audit, ledger as L
from xmlshred.operators.typing import LoadOptions
from xmlshred.plans.load import import_batch, load, prepare
from xmlshred.plans.requisition import requisition_layout
from xmlshred.session import Stage
from xmlshred.sources.files import inbound_documents
from xmlshred.sources.store import TableStore, VersionedTable

LANDING_DIR = "/srv/inbound/landing"


def _t(spark, data_dir, name) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _ledger(spark, data_dir, ledger_dir: str | None) -> tuple[VersionedTable, DataFrame]:
    """Where the job keeps the ledger, and the ledger as it stands there; the
    first job starts from the table ``file_ledger``."""
    store = VersionedTable(spark, ledger_dir or Stage(spark).path("ledger"))
    stored = store.read()
    return store, _t(spark, data_dir, "file_ledger") if stored is None else stored


def ledger_pending_files(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Remote files new or changed against the ledger; the ledger in which
    matching name-only entries adopt their file is written."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    listings = _t(spark, data_dir, "remote_listings")
    store.write(L.adopt_name_only(ledger, listings))
    return L.pending_files(listings, ledger)


def ledger_adopted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after matching name-only entries adopt their listed file."""
    listings, ledger = _t(spark, data_dir, "remote_listings"), _t(spark, data_dir, "file_ledger")
    return L.adopt_name_only(ledger, listings)


def ledger_upsert(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The whole ledger after recording the pending files as copied."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    pending = L.pending_files(_t(spark, data_dir, "remote_listings"), ledger)
    return store.write(L.upsert_copied(ledger, pending, LANDING_DIR)).select(
        "source_path", "file_name", "length", "last_write_utc", "local_path", "status")


def ledger_mark_status(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The ledger after the latest outcomes of the event log are set in it."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    outcomes = L.latest_outcomes(_t(spark, data_dir, "ingest_log"))
    return store.write(L.mark_status(ledger, outcomes)).select("entry_id", "status")


def ledger_seed(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Append an entry for each local file that the ledger does not know by
    name; the new entries."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    entries = L.seed_entries(ledger, _t(spark, data_dir, "xml_docs").select("path", "file_name"))
    store.write(L.append_entries(ledger, entries))
    return entries


def ledger_import_history(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Write a ledger of the names in the legacy line history."""
    store = VersionedTable(spark, ledger_dir or Stage(spark).path("ledger"))
    migrated = store.write(L.history_ledger(L.import_history(_t(spark, data_dir, "history_lines"))))
    return migrated.select(F.col("entry_id").alias("line_no"), "file_name", "status")


def import_ledger_file(spark: SparkSession, path: str, ledger_dir: str | None = None) -> DataFrame:
    """Take over the ledger file of an older installation, JSON or lines."""
    entries = L.read_ledger_file(spark, path)
    store = VersionedTable(spark, ledger_dir or Stage(spark).path("ledger"))
    migrated = store.write(entries.withColumnRenamed("position", "entry_id").select(*L.LEDGER_COLUMNS))
    return migrated.withColumnRenamed("entry_id", "position")


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_state(_t(spark, data_dir, "file_ledger"))


def stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    s = L.stable_rows(_t(spark, data_dir, "remote_listings"))
    return s.where("_stable").select("poll_id", "source_path", "length", "mtime")


def _replay(spark, data_dir, ledger_dir) -> tuple[DataFrame, DataFrame]:
    """The copies that all polls make, and the ledger written after them."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    listings = _t(spark, data_dir, "remote_listings")
    copies = Stage(spark).put(L.replay_polls(listings, ledger), "copies")
    return copies, store.write(L.ledger_after_polls(listings, ledger, copies, LANDING_DIR))


def poll_replay(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The copies made when all polls are replayed; the final ledger is written."""
    return _replay(spark, data_dir, ledger_dir)[0].select("source_path", "poll_id", "length", "mtime")


def ledger_after_replay(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The effective entries of the ledger after all polls were replayed."""
    return L.effective_entries(_replay(spark, data_dir, ledger_dir)[1]).drop("entry_id", "entries")


def _load_copies(spark, data_dir, copies: DataFrame, order: Column, out_dir: str | None) -> DataFrame:
    """Load copied remote files in the order of the string ``order``.

    A copy's content is that of the file of its name, ignoring case; the first
    in lower-cased path order of several.  Below ``out_dir``, rows go to the
    requisition tables ``tables``, files to their outcome's area, and copy,
    success and failure events to ``events``.  Returns ``copies`` with the local
    ``path``, the ledger ``status`` and ``total_rows``, null for a failure."""
    stage = Stage(spark)
    name = F.lower("file_name").alias("_ln")
    docs = _t(spark, data_dir, "xml_docs").select(name, "path", "xml").join(copies.select(name).distinct(), "_ln", "left_semi")
    content = docs.groupBy("_ln").agg(F.min_by("xml", F.lower("path")).alias("xml"))
    local = F.concat(F.lit(LANDING_DIR + "/"), F.col("file_name")).alias("path")
    files = copies.withColumn("_ln", F.lower("file_name")).join(content, "_ln", "left").select(order.alias("doc_id"), local, *copies.columns, "xml")
    layout, out, batch = requisition_layout(spark, data_dir), out_dir or stage.path("landing"), uuid.uuid4().hex
    tables = TableStore(spark, f"{out}/tables", layout)
    events = copies.select(
        F.current_timestamp().cast("timestamp_ntz").alias("ts"), F.lit("remote-copy").alias("type"), F.col("source_path").alias("source"), local.alias("dest"))
    checked = prepare(files, layout, LoadOptions(), stage, order=F.col("doc_id"))
    res = import_batch(load(checked, layout, stored=tables, exclude_batch=batch), tables, batch, out, events)
    added = res.rows_added().groupBy("doc_id").agg(F.sum("rows_added").alias("n"))
    passed = F.col("status") == "imported"
    outcomes = res.outcomes(*[c for c in copies.columns if c not in ("file_name", "mtime", "length")]).join(added, "doc_id", "left")
    return stage.put(outcomes.select(
        "path", *copies.columns, F.when(passed, L.IMPORTED).otherwise(L.FAILED).cast("int").alias("status"),
        F.when(passed, F.coalesce("n", F.lit(0))).alias("total_rows"), F.col("doc_id").alias("_order")), "outcomes")


def _mark_loaded(store: VersionedTable, ledger: DataFrame, loaded: DataFrame) -> None:
    """Write the ledger with the status of the last load of each local path."""
    last = loaded.groupBy(F.lower("path").alias("_lp")).agg(F.max_by("status", "_order").alias("_status"))
    store.write(L.mark_paths(ledger, last))


def _load_pending(spark, data_dir, store: VersionedTable, ledger: DataFrame, out_dir: str | None) -> DataFrame:
    """Copy and load the pending files in name order; the ledger records each
    copy with the status of its load."""
    listings = _t(spark, data_dir, "remote_listings")
    pending = Stage(spark).put(L.pending_files(listings, ledger), "pending")
    loaded = _load_copies(spark, data_dir, pending, F.concat_ws(" ", F.lower("file_name"), F.lower("source_path")), out_dir)
    _mark_loaded(store, L.upsert_copied(L.adopt_name_only(ledger, listings), pending, LANDING_DIR), loaded)
    return loaded.select("source_path", "file_name", "length", "mtime", "status")


def remote_import(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the remote service over all polls: each stable, pending file is copied
    and loaded at once, onto the rows of the copies before it.

    All copies are loaded in one plan.  The first copy with a row gets it, by
    poll and path, so each has the rows that it would have added at its time."""
    copies, ledger = _replay(spark, data_dir, ledger_dir)
    order = F.concat_ws(" ", F.lpad(F.col("poll_id").cast("string"), 20, "0"), "source_path")
    loaded = _load_copies(spark, data_dir, copies.drop("_source_path"), order, out_dir)
    _mark_loaded(_ledger(spark, data_dir, ledger_dir)[0], ledger, loaded)
    kind = F.when(F.col("status") == L.IMPORTED, "file-success").otherwise("file-failure")
    return loaded.select("source_path", "poll_id", kind.alias("type"), "total_rows")


def failed_retry(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load again the local files of the ledger's failed entries, in the order
    of the entries, onto the tables that hold the other files.

    An entry whose file is gone stays failed.  New rows, events and outcomes go
    below ``out_dir``, and the ledger gets the new status."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    stage, layout = Stage(spark), requisition_layout(spark, data_dir)
    failed = L.effective_entries(ledger).where(F.col("status") == L.FAILED).select("entry_id").join(ledger.select("entry_id", "file_name", "local_path"), "entry_id")
    docs = _t(spark, data_dir, "xml_docs")
    local = docs.join(failed.select(F.lower("local_path").alias("_lp")).distinct(), F.lower("path") == F.col("_lp"))
    files = stage.put(local.groupBy("_lp").agg(F.min_by(F.struct("doc_id", "xml"), "doc_id").alias("f")).select("_lp", "f.*"), "failed-files")
    out = out_dir or stage.path("retry")
    tables = TableStore(spark, f"{out}/tables", layout)
    others = prepare(inbound_documents(docs).join(files.select("doc_id"), "doc_id", "left_anti"), layout, LoadOptions(), stage)
    import_batch(load(others, layout, stored=tables, exclude_batch="others"), tables, "others", out)
    again = failed.join(files.drop("doc_id"), F.lower("local_path") == F.col("_lp"), "left").select(
        F.col("entry_id").alias("doc_id"), F.coalesce("local_path", "file_name").alias("path"), "file_name", "xml")
    checked = prepare(again, layout, LoadOptions(), Stage(spark), order=F.lpad(F.col("doc_id").cast("string"), 20, "0"))
    res = import_batch(load(checked, layout, stored=tables, exclude_batch="again"), tables, "again", out)
    added = res.rows_added().groupBy("doc_id").agg(F.sum("rows_added").alias("n"))
    passed = F.col("status") == "imported"
    outcomes = stage.put(res.outcomes().join(added, "doc_id", "left").select(
        F.col("doc_id").alias("entry_id"), "file_name", F.when(passed, L.IMPORTED).otherwise(L.FAILED).cast("int").alias("status"),
        F.when(passed, F.coalesce("n", F.lit(0))).alias("total_rows")), "retried")
    new = ledger.join(outcomes.select("entry_id", F.col("status").alias("_new")), "entry_id", "left")
    store.write(new.withColumn("status", F.coalesce("_new", "status").cast("int")).select(*L.LEDGER_COLUMNS))
    return outcomes


def service_catch_up(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Seed the ledger with the local files, then load what is still pending
    remotely against the seeded ledger; the files loaded."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    local = _t(spark, data_dir, "xml_docs").select("path", "file_name")
    seeded = store.write(L.append_entries(ledger, L.seed_entries(ledger, local)))
    return _load_pending(spark, data_dir, store, seeded, out_dir).drop("status")


def landing_sync(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One poll: pending files are copied, loaded with the requisition rules
    and marked in the ledger as imported (1) or failed (2)."""
    store, ledger = _ledger(spark, data_dir, ledger_dir)
    return _load_pending(spark, data_dir, store, ledger, out_dir)


# ---------------------------------------------------------------- events

def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ingest_stats(_t(spark, data_dir, "ingest_log"))


def file_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.file_outcome_history(_t(spark, data_dir, "ingest_log"))


def event_jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as JSON lines and read it back."""
    events = _t(spark, data_dir, "ingest_log")
    path = Stage(spark).path("events.jsonl")
    audit.event_json_objects(events).write.mode("overwrite").json(path)
    return audit.read_event_json(spark, path, events.schema["ts"].dataType)


# SQL (DuckDB dialect, tables registered under their names) stating what
# some of these jobs return; the tests compare the jobs with it.

LEDGER_CURRENT_STATE_SQL = """
WITH e AS (
  SELECT CASE WHEN source_path IS NOT NULL THEN 'path' ELSE 'name' END AS kind,
         CASE WHEN source_path IS NOT NULL THEN lower(source_path) ELSE lower(file_name) END AS entry_key,
         entry_id, status
  FROM file_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, entry_key ORDER BY entry_id DESC) AS rn,
             count(*) OVER (PARTITION BY kind, entry_key) AS entries FROM e)
SELECT kind, entry_key, entry_id, status, CAST(entries AS BIGINT) AS entries FROM r WHERE rn = 1
"""

LEDGER_IMPORT_HISTORY_SQL = """
SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS file_name, CAST(1 AS INTEGER) AS status
FROM history_lines
WHERE length(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) > 0
"""

FILE_OUTCOME_HISTORY_SQL = """
WITH e AS (SELECT * FROM ingest_log WHERE type IN ('file-success', 'file-failure') AND file IS NOT NULL),
l AS (SELECT file, type, ts,
             row_number() OVER (PARTITION BY file ORDER BY ts DESC, event_id DESC) AS rn FROM e)
SELECT e.file, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE e.type = 'file-success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE e.type = 'file-failure') AS BIGINT) AS failures,
       any_value(l.type) AS last_type, any_value(l.ts) AS last_ts
FROM e JOIN l ON l.file = e.file AND l.rn = 1
GROUP BY e.file
"""

STABLE_FILES_SQL = """
WITH d AS (SELECT DISTINCT poll_id, source_path, length, mtime
           FROM remote_listings WHERE lower(file_name) LIKE '%.xml'),
w AS (SELECT *, lag(length) OVER (PARTITION BY lower(source_path) ORDER BY poll_id) AS prev FROM d)
SELECT poll_id, source_path, length, mtime FROM w WHERE prev = length
"""

LEDGER_PENDING_FILES_SQL = """
WITH l AS (SELECT DISTINCT poll_id, source_path, file_name, length, mtime
           FROM remote_listings WHERE lower(file_name) LIKE '%.xml'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(source_path) ORDER BY poll_id DESC) AS rn
                          FROM l) WHERE rn = 1),
p AS (SELECT lp, length AS elen, last_write_utc AS emt FROM (
        SELECT lower(source_path) AS lp, length, last_write_utc,
               row_number() OVER (PARTITION BY lower(source_path) ORDER BY entry_id DESC) AS rn
        FROM file_ledger WHERE source_path IS NOT NULL) WHERE rn = 1),
n AS (SELECT DISTINCT lower(file_name) AS ln FROM file_ledger WHERE source_path IS NULL)
SELECT latest.source_path, latest.file_name, latest.length, latest.mtime
FROM latest
LEFT JOIN p ON p.lp = lower(latest.source_path)
LEFT JOIN n ON n.ln = lower(latest.file_name)
WHERE NOT (CASE WHEN p.lp IS NOT NULL THEN coalesce(p.elen = latest.length AND p.emt = latest.mtime, false)
                ELSE n.ln IS NOT NULL END)
"""

LEDGER_SEED_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY lower(file_name) ORDER BY lower(path), path) AS rn
           FROM xml_docs WHERE lower(file_name) LIKE '%.xml')
SELECT file_name, path AS local_path, CAST(1 AS INTEGER) AS status, CAST(NULL AS VARCHAR) AS source_path
FROM f
WHERE rn = 1 AND lower(file_name) NOT IN (SELECT lower(file_name) FROM file_ledger)
"""
