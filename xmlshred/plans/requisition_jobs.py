"""Jobs over the requisition files of a data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the
``xml_docs`` and ``xsd_schemas`` tables, and returns a DataFrame.  Jobs over
"stored tables" import all eligible files into empty stored tables first
(below the session's checkpoint folder) and read them back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlshred.functions.dates import date_valid_flag, format_date, normalize_date
from xmlshred.functions.masking import mask_identifier, preview_item
from xmlshred.layout import Layout
from xmlshred.operators.identity import identity_violations
from xmlshred.operators.typing import LoadOptions
from xmlshred.plans import views
from xmlshred.plans.load import import_batch, load, prepare, prepare_large, write_outcomes
from xmlshred.plans.requisition import (
    DATE_COLUMNS, REQUISITION_TABLE, ROOT_TABLE, RequisitionRun, requisition_layout, scanned_docs)
from xmlshred.plans.withdrawal import withdraw_files
from xmlshred.session import Stage, short_shuffles
from xmlshred.sources.files import move_files, read_folder
from xmlshred.sources.store import TableStore

# The flat diagnosis-code view of the requisition schema.
CODE_VIEW = views.CodeViewSpec(
    code_column="SNOMEDKODE",
    code_output="Snomedkode",
    identifier_column="CPRNR",
    key_columns={"DsetId": "DSET", "RekvId": "DSETREKV"},
    context={"RekvStamansv": ("DSETREKV", "STAMANSV", 255), "RekvNr": ("DSETREKV", "Rekvnr", 64)},
    date_table="DSETREKV",
    date_columns=DATE_COLUMNS,
    stop_at=None,
)
DATE_ISSUES_VIEW = "vw_DSETREKV_DateNormalizationIssues"


def _run(spark, data_dir, opts: LoadOptions = LoadOptions()) -> RequisitionRun:
    return RequisitionRun(spark, data_dir, opts)


def _stored(spark, data_dir, opts: LoadOptions = LoadOptions()) -> tuple[RequisitionRun, dict]:
    run = _run(spark, data_dir, opts)
    return run, run.stored_tables()


def _pos(i: int) -> F.Column:
    return F.col("_path")[i]


# ---------------------------------------------------------------- loading

def requisition_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every eligible file: write the nine tables, route failed files
    to the error area with their message, write the audit trail, one event
    per file and the running statistics; report the rows each passing file
    added per table (first file in path order wins a duplicate)."""
    run = _run(spark, data_dir)
    store = run.store("import")
    res = run.load(store, exclude_batch="import")
    import_batch(res, store, "import", run.stage.path("import_out"))
    return res.rows_added()


def import_folder(spark: SparkSession, folder: str, imported: str, failed: str, layout: Layout,
                  tables: TableStore, out_dir: str, large: bool = False) -> DataFrame:
    """Load the requisition files in ``folder``/<sender>/ onto ``tables`` and
    move each to the same place below ``imported`` or ``failed``.

    Files move once their rows are committed.  If the job stops in between, the
    next one finds the rows stored, adds none and moves the files.  Files are the
    same document if their texts are, whatever their encoding.  With ``large``,
    files may be larger than the memory of a task (see ``sources/large_documents.py``).

    Returns ``path`` (below the folder), ``area`` ('imported' or 'error') and
    ``total_rows``, the rows that the file added; null for a failed one."""
    stage, batch = Stage(spark), uuid.uuid4().hex
    text = F.regexp_replace("xml", r"\A\x{FEFF}?(<\?xml[^>]*\?>)?", "")
    with short_shuffles(spark):
        if large:
            documents, checked = prepare_large(spark, folder, layout, LoadOptions(), stage)
        else:
            documents, checked = None, prepare(read_folder(spark, folder), layout, LoadOptions(), stage, content=text, keep_text=False)
        res = import_batch(load(checked, layout, stored=tables, exclude_batch=batch, documents=documents), tables, batch, out_dir)
        added = res.rows_added().groupBy("doc_id").agg(F.sum("rows_added").alias("n"))
        passed = F.col("status") == "imported"
        outcomes = stage.put(res.outcomes().join(added, "doc_id", "left").select(
            "path", F.when(passed, "imported").otherwise("error").alias("area"), F.when(passed, F.coalesce("n", F.lit(0))).alias("total_rows")), "areas")
    areas = {"imported": imported, "error": failed}
    move_files(spark, ((f"{folder}/{r.path}", f"{areas[r.area]}/{r.path}") for r in outcomes.toLocalIterator()))
    return outcomes


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load onto empty tables would add per file and table; the
    plan ends in counts and writes nothing, so no parsed document stays on disk."""
    layout = requisition_layout(spark, data_dir)
    return load(prepare(scanned_docs(spark, data_dir), layout), layout).rows_added()


def requisition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then load them again onto the stored tables."""
    run = _run(spark, data_dir)
    store = run.store("reload")
    first = run.load(store, exclude_batch="first")
    store.append("first", first.tables())
    rows_first = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    second = run.load(store, exclude_batch="second")
    store.append("second", second.tables())
    after = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    return (rows_first.withColumnRenamed("C", "rows_first")
            .join(after.withColumnRenamed("C", "rows_after_reload"), "T")
            .select(F.col("T").alias("table_name"), "rows_first", "rows_after_reload"))


def incremental_load(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Load files older than ``cutoff`` first, then the rest onto the stored
    tables; also what the second batch would append with idempotency off."""
    before = F.col("mtime") < F.lit(cutoff).cast(T.TimestampNTZType())
    run = RequisitionRun(spark, data_dir, part=F.when(before, "early").when(~before, "late"))
    early, late = (run.checked.where(F.col("part") == when) for when in ("early", "late"))
    store = run.store("incremental")
    first = run.load(store, exclude_batch="early", checked=early)
    store.append("early", first.tables())
    stored = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    second = run.load(store, exclude_batch="late", checked=late)
    store.append("late", second.tables())
    added = _totals(second.rows_added(), run.layout, "rows_added")
    appended = load(late, run.layout, LoadOptions(dedup=False, load_id="late"))
    app = _totals(appended.rows_added(), run.layout, "rows_appended")
    return (stored.select(F.col("T").alias("table_name"), F.col("C").alias("rows_stored"))
            .join(added, "table_name").join(app, "table_name")
            .select("table_name", "rows_stored", "rows_added", "rows_appended"))


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files month by month, as a service does over a year, then merge
    the small files that this leaves; rows and files of each table before and
    after."""
    run = RequisitionRun(spark, data_dir, part=F.date_format("mtime", "'month' yyyy-MM"))
    store = run.store("monthly")
    for r in run.checked.select("part").distinct().orderBy("part").collect():
        store.append(r.part, run.load(store, exclude_batch=r.part, checked=run.checked.where(F.col("part") == r.part)).tables())

    def state(when: str) -> DataFrame:
        counts = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
        files = spark.createDataFrame([(t.upper(), len(store.files(t))) for t in run.layout.tables], f"T string, files_{when} long")
        return run.stage.put(counts.withColumnRenamed("C", f"rows_{when}").join(files, "T"), when)

    before = state("before")
    store.compact()
    return before.join(state("after"), "T").select(
        F.col("T").alias("table_name"), "rows_before", "rows_after", "files_before", "files_after")


def file_withdrawal(spark: SparkSession, data_dir: str, since: str = "2026-04-01", until: str = "2026-07-01") -> DataFrame:
    """Load all files, then take those with a time from ``since`` to before
    ``until`` back out; rows of each table before and after."""
    run = _run(spark, data_dir)
    store = run.store("withdrawal")
    res = run.load(store)
    store.append("all", res.tables(), deliveries=res.deliveries())
    counts = lambda: views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    before = counts().select(F.col("T").alias("table_name"), F.col("C").alias("rows_before"))
    day = lambda text: F.lit(text).cast(T.TimestampNTZType())
    withdraw_files(store, run.checked.where((F.col("mtime") >= day(since)) & (F.col("mtime") < day(until))))
    after = counts().select(F.col("T").alias("table_name"), F.col("C").alias("rows_after"))
    return before.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")


def upgrade_schema(old: RequisitionRun, new: RequisitionRun, column: str) -> DataFrame:
    """Load the files of ``old`` with its schema and then, onto the same tables,
    those of ``new`` with a schema that has more columns and tables.

    Per table of the new schema: the rows of the first load, those that the second
    added, and how many have no value in ``column`` at the end (0 without it)."""
    first = old.store("upgraded")
    first.append("old", old.load(first).tables())
    store = TableStore(old.spark, first.root, new.layout)
    rows = views.table_row_counts({t: store.read(t) for t in new.layout.tables}, new.layout)
    added = new.load(store)
    added.stage_added()
    store.append("new", added.tables())
    unfilled = reduce(DataFrame.union, [
        store.read(t.name).agg(F.lit(t.name).alias("table_name"), F.count_if(F.col(column).isNull() if column in [c.name for c in t.columns] else F.lit(False)).alias("unfilled"))
        for t in new.layout.tables.values()])
    return (rows.select(F.col("T").alias("table_name"), F.col("C").alias("rows_old"))
            .join(_totals(added.rows_added(), new.layout, "rows_added"), "table_name").join(unfilled, "table_name"))


def _totals(rows_added: DataFrame, layout, name: str) -> DataFrame:
    names = reduce(DataFrame.unionByName, [
        rows_added.sparkSession.range(1).select(F.lit(t).alias("table_name")) for t in layout.tables])
    sums = rows_added.groupBy("table_name").agg(F.sum("rows_added").alias(name))
    return names.join(sums, "table_name", "left").select("table_name", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load's rows to the nine stored tables (parents first, batch
    visible in all or none) and count what reads back."""
    run, stored = _stored(spark, data_dir)
    return views.table_row_counts(stored, run.layout).select(F.col("T").alias("table_name"), F.col("C").alias("rows"))


def file_atomic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element rows kept (files without violations) and dropped (well-formed
    files with a violation), per table, before deduplication."""
    run = _run(spark, data_dir)
    res = run.load()
    parts = []
    for t in run.layout.tables:
        parts.append(res.rows[t].groupBy().agg(
            F.count_if(F.col("_doc_ok")).alias("rows_kept"),
            F.count_if(~F.col("_doc_ok")).alias("rows_dropped"))
            .select(F.lit(t).alias("table_name"), "rows_kept", "rows_dropped"))
    return reduce(DataFrame.unionByName, parts)


def file_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each scanned file to imported or error: the documents are written
    to ``out_dir`` (default: below the checkpoint folder), one area per
    status, failed ones with their error message."""
    run = _run(spark, data_dir)
    folder = out_dir or run.stage.path("quarantine")
    write_outcomes(run.load(), folder)
    return spark.read.parquet(folder).select("doc_id", "path", "status", "error")


def load_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation per file, rule, table and column, before rejection;
    malformed files appear once with rule 'malformed'.  No values shown."""
    d = _run(spark, data_dir).checked
    v = (d.where("well_formed").select("doc_id", F.explode("_doc_violations").alias("v"))
         .groupBy("doc_id", F.col("v.rule").alias("rule"), F.col("v.table_name").alias("table_name"),
                  F.col("v.column_name").alias("column_name"))
         .agg(F.count(F.lit(1)).alias("violations")))
    m = d.where(~F.col("well_formed")).select(
        "doc_id", F.lit("malformed").alias("rule"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"), F.lit(1).cast("bigint").alias("violations"))
    return v.unionByName(m)


# ------------------------------------------------------------- shredding

def xml_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents a scan of the inbound site folders lists."""
    from xmlshred.plans.requisition import scanned_docs

    return scanned_docs(spark, data_dir).select("doc_id", "path", "length", "mtime")


def xml_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formedness and the declared shape's sizes per scanned file."""
    d = _run(spark, data_dir).checked
    rekv = F.filter(F.col("DSET")[0]["DSETREKV"], lambda r: r["_declared"])
    mate = F.flatten(F.transform(rekv, lambda r: F.filter(r["DSETREKVMATE"], lambda m: m["_declared"])))
    diag = F.flatten(F.transform(mate, lambda m: F.filter(m["DSETREKVMATEDIAG"], lambda x: x["_declared"])))
    wf = F.col("well_formed")
    return d.select("doc_id", wf.alias("well_formed"),
                    F.when(wf, F.coalesce(F.size(rekv), F.lit(0))).cast("bigint").alias("rekv"),
                    F.when(wf, F.coalesce(F.size(mate), F.lit(0))).cast("bigint").alias("mate"),
                    F.when(wf, F.coalesce(F.size(diag), F.lit(0))).cast("bigint").alias("diag"))


def shred_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element rows per well-formed file and table, before any rejection."""
    res = _run(spark, data_dir).load()
    return res.element_rows()


def shred_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position keys (deduplication off): every element row with its key and
    its parent's key, connected without joins."""
    run = _run(spark, data_dir)
    res = load(run.checked, run.layout, LoadOptions(dedup=False))
    parts = []
    for t in run.layout.tables.values():
        parent = F.col(t.parent_key) if t.parent else F.lit(None).cast("string")
        parts.append(res.rows[t.name].select(
            F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"),
            F.lit(t.parent).cast("string").alias("parent_table"), parent.alias("parent_key"), "doc_id"))
    return reduce(DataFrame.unionByName, parts)


def shred_root_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-only root row of each well-formed file, keyed by content."""
    res = _run(spark, data_dir).load()
    return res.rows[ROOT_TABLE].select("doc_id", F.col(ROOT_TABLE + "Id").alias("dset_key"))


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes and leaves of each requisition element as columns, before
    defaults (absent is NULL)."""
    run = _run(spark, data_dir)
    r = run.checked.select("doc_id", F.explode("DSET").alias("d")).select("doc_id", F.explode("d.DSETREKV").alias("r"))
    return r.select("doc_id", (F.col("r._pos")).alias("rekv_pos"), *[
        F.col("r")[c].alias(c) for c in ("Inst", "Rekvnr", "TEAM", "CPRNR", "REKVDATO", "SUPPLDATO", "STAMANSV")])


def backfill_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen rows with required leaves defaulted (MATNR 0, MATTYPE '');
    rows whose MATNR is present but not an integer are left out."""
    run = _run(spark, data_dir)
    t = run.layout.table("DSETREKVMATE")
    rows = run.load().rows[t.name]
    matnr_raw_bad = F.exists("_violations", lambda v: (v["column_name"] == "MATNR") & (v["rule"] == "type"))
    return rows.where(~matnr_raw_bad).select(
        "doc_id", _pos(0 + 1).alias("rekv_pos"), _pos(2).alias("mate_pos"), "Inst", "MATNR", "MATTYPE")


def unwrap_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with elements that map to no table: how many, and how many known
    elements were attached to the nearest mapped ancestor instead."""
    d = _run(spark, data_dir).checked
    return d.where("well_formed and unknown_elements > 0").select(
        "doc_id", F.col("unknown_elements").cast("bigint").alias("unknown_elements"),
        F.col("reattached").cast("bigint").alias("reattached"))


def stored_parents(added: DataFrame, layout: Layout, stage: Stage) -> DataFrame:
    """``added`` (``table_name``, ``row_key``, ``parent_key``, ...), without root rows,
    and whether each row's parent row is ``kept``: there, and itself not dropped.

    Decided level by level, for all tables of a level at once."""
    depth = {t: len(layout.ancestors(t)) for t in layout.tables}
    parent = F.coalesce(*[F.when(F.col("table_name") == t.name, t.parent) for t in layout.tables.values() if t.parent])
    at = lambda d: F.col("table_name").isin([t for t in layout.tables if depth[t] == d])
    above, levels = added.where(at(0)), []
    for d in range(1, max(depth.values()) + 1):
        keys = above.select(F.col("table_name").alias("parent_table"), F.col("row_key").alias("parent_key"), F.lit(True).alias("kept"))
        level = added.where(at(d)).withColumn("parent_table", parent).join(keys, ["parent_table", "parent_key"], "left")
        levels.append(stage.put(level.withColumn("kept", F.col("kept").isNotNull()), f"level-{d}"))
        above = levels[-1].where("kept")
    return reduce(DataFrame.unionByName, levels)


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each child table whose parent row is stored (kept) or not
    (dropped, with all descendants of a dropped row)."""
    run = _run(spark, data_dir)
    res = run.load(parents=True)
    res.stage_added()
    rows = stored_parents(res.added, run.layout, run.stage)
    children = [t for t in run.layout.tables.values() if t.parent]
    about = spark.createDataFrame([(t.name, t.parent, t.element, t.parent_key) for t in children],
                                  "table_name string, parent_table string, Element string, FkColumn string")
    # each dropped row is audited as a skip with reason "missing parent"
    rows.where("NOT kept").drop("parent_table").join(F.broadcast(about), "table_name").select(
        "doc_id", F.lit("skip").alias("Event"), "Element", F.col("table_name").alias("Table"), F.col("row_key").alias("NewId"),
        F.col("parent_table").alias("ParentTable"), F.col("parent_key").alias("ParentId"), "FkColumn",
        F.lit("missing parent").alias("Reason"), F.current_timestamp().alias("Timestamp")) \
        .write.mode("overwrite").parquet(run.stage.path("orphan_audit"))
    counts = rows.groupBy("table_name").agg(F.count_if("kept").alias("rows_kept"), F.count_if(~F.col("kept")).alias("rows_dropped"))
    none = F.lit(0).cast("bigint")
    return about.join(counts, "table_name", "left").select(
        "table_name", "parent_table", F.coalesce("rows_kept", none).alias("rows_kept"), F.coalesce("rows_dropped", none).alias("rows_dropped"))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored child rows whose foreign key matches no stored parent row."""
    run, stored = _stored(spark, data_dir)
    parts = []
    for t in run.layout.tables.values():
        if t.parent is None:
            continue
        p = run.layout.tables[t.parent]
        orphans = stored[t.name].join(stored[p.name].select(F.col(p.key).alias(t.parent_key)),
                                      t.parent_key, "left_anti")
        parts.append(orphans.groupBy().agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(t.name).alias("table_name"), F.lit(p.name).alias("parent_table"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def dedup_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passing file: its diagnosis elements and the rows it adds."""
    res = _run(spark, data_dir).load()
    name = "DSETREKVMATEDIAG"
    docs = res.documents.where("_doc_ok").select("doc_id")
    el = res.rows[name].where("_doc_ok").groupBy("doc_id").agg(F.count(F.lit(1)).alias("diag_elements"))
    added = res.winners[name].groupBy("doc_id").agg(F.count(F.lit(1)).alias("diag_rows"))
    return (docs.join(el, "doc_id", "left").join(added, "doc_id", "left")
            .select("doc_id", F.coalesce("diag_elements", F.lit(0)).alias("diag_elements"),
                    F.coalesce("diag_rows", F.lit(0)).alias("diag_rows")))


def constraint_report(run: RequisitionRun) -> DataFrame:
    """Breaches of the schema's identity constraints per file and constraint,
    in all well-formed files of a run."""
    return identity_violations(run.checked, run.layout)


# ----------------------------------------------------------------- views

def table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    v = views.table_view(stored, run.layout, REQUISITION_TABLE, DATE_COLUMNS)
    return v.select("Inst", "Rekvnr", "CPRNR", "REKVDATO", "MODTDATO",
                    "REKVDATO_DATE", "MODTDATO_DATE", "SVARDATO_DATE")


def date_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    return views.date_issues(stored, run.layout, REQUISITION_TABLE, DATE_COLUMNS, ("Rekvnr",)) \
        .select("Rekvnr", *DATE_COLUMNS)


def date_issues_respect_nillable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date issues over a load that keeps nil leaves as NULL."""
    run, stored = _stored(spark, data_dir, LoadOptions(respect_nillable=True))
    return views.date_issues(stored, run.layout, REQUISITION_TABLE, DATE_COLUMNS, ("Rekvnr",)) \
        .select("Rekvnr", *DATE_COLUMNS)


def date_issue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_issues(spark, data_dir).groupBy().agg(F.count(F.lit(1)).alias("issues"))


def deploy_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all stored tables plus the number of date issues."""
    run, stored = _stored(spark, data_dir)
    counts = views.table_row_counts(stored, run.layout).select(F.col("T").alias("name"), F.col("C").alias("rows"))
    issues = date_issue_count(spark, data_dir).select(F.lit(DATE_ISSUES_VIEW).alias("name"), F.col("issues").alias("rows"))
    return counts.unionByName(issues)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    return views.table_row_counts(stored, run.layout)


def child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    v = views.child_counts(stored, run.layout, "DSETREKVMATE")
    return v.select("Rekvnr", "MATNR", "MATTYPE", *[c for c in v.columns if c.endswith("Count")])


def ancestor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    w = views.ancestor_join(stored, run.layout, "DSETREKVMATEMAKR", stop_at=ROOT_TABLE)
    return w.select(F.col("DSETREKVMATEMAKR__FRITEKST").alias("FRITEKST"),
                    F.col("DSETREKVMATE__MATNR").alias("MATNR"), F.col("DSETREKVMATE__MATTYPE").alias("MATTYPE"),
                    F.col("DSETREKV__Rekvnr").alias("Rekvnr"), F.col("DSETREKV__Inst").alias("Inst"),
                    F.col("DSETREKV__CPRNR").alias("CPRNR"))


def code_view(spark: SparkSession, data_dir: str) -> DataFrame:
    run, stored = _stored(spark, data_dir)
    return views.code_view(stored, run.layout, CODE_VIEW)


def specimen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of each stored specimen: its codes, and its macroscopy,
    microscopy and conclusion, a line for each row."""
    _, stored = _stored(spark, data_dir)
    return views.line_reports(stored["DSETREKVMATE"], "DSETREKVMATEId", "SEKVENSNR", {
        "codes": (stored["DSETREKVMATEDIAG"], "SNOMEDKODE"), "macroscopy": (stored["DSETREKVMATEMAKR"], "FRITEKST"),
        "microscopy": (stored["DSETREKVMATEMIKR"], "FRITEKST"), "conclusion": (stored["DSETREKVMATEKONK"], "FRITEKST")}).select(
        "Rekvnr", "MATNR", "MATTYPE", F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
        *[F.array_join(c, "\n").alias(c) for c in ("macroscopy", "microscopy", "conclusion")])


def masked_code_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The code view with the person identifier masked, written as Parquet
    files to ``out_dir`` (default: below the checkpoint folder)."""
    v = code_view(spark, data_dir)
    out = v.select("Snomedkode", mask_identifier(F.col("CPRNR")).alias("CPRNR"), "RekvNr", "RekvStamansv",
                   "SourceTable", "REKVDATO", "SVARDATO")
    out.write.mode("overwrite").parquet(out_dir or _run(spark, data_dir).stage.path("code_export"))
    return out


def date_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: all rows, valid, invalid (blank included) and blank."""
    run, stored = _stored(spark, data_dir)
    rekv = stored[REQUISITION_TABLE]
    long = rekv.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in DATE_COLUMNS])).alias("x"))
    return (long.groupBy(F.col("x.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(normalize_date(F.col("x.v")).isNotNull()).alias("valid"),
        F.count_if(F.col("x.v").isNotNull() & normalize_date(F.col("x.v")).isNull()).alias("invalid"),
        F.count_if(F.col("x.v") == "").alias("blank")))


# ------------------------------------------------------ scalar functions

def _date_values(spark, data_dir) -> DataFrame:
    res = _run(spark, data_dir).load()
    rekv = res.passing(REQUISITION_TABLE)
    return rekv.select(F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS])).alias("raw")).distinct()


def normalize_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _date_values(spark, data_dir).select("raw", normalize_date(F.col("raw")).alias("parsed"))


def date_valid_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _date_values(spark, data_dir).select("raw", date_valid_flag(F.col("raw")).alias("valid"))


def format_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _date_values(spark, data_dir).select("raw", format_date(F.col("raw")).alias("display"))


def mask_identifier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _run(spark, data_dir).load()
    rekv = res.passing(REQUISITION_TABLE)
    raw = rekv.select(F.explode(F.array("CPRNR", "CPRNRMOR")).alias("raw")).distinct()
    return raw.select("raw", mask_identifier(F.col("raw")).alias("masked"))


def preview_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit preview of each added diagnosis row."""
    run = _run(spark, data_dir)
    res = run.load()
    t = run.layout.table("DSETREKVMATEDIAG")
    rows = res.new[t.name]
    items = []
    for c in t.columns:
        item = preview_item(c.name, F.col(c.name), c.is_string)
        supplied = F.col(c.name).isNotNull() if c.nullable else F.lit(True)
        items.append(F.when(supplied, item))
    return rows.select("doc_id", _pos(1).alias("rekv_pos"), _pos(2).alias("mate_pos"), _pos(3).alias("diag_pos"),
                       F.concat_ws("; ", *items).alias("preview"))


# ----------------------------------------------------------------- audit

def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load decisions per file, event and table (passing files only); the
    row-level audit trail (time, file, event, element, table, new key,
    parent table and key, foreign key column, reason, masked preview) is
    written alongside."""
    from xmlshred.operators.audit import audit_counts, audit_trail

    run = _run(spark, data_dir)
    res = run.load()
    audit_trail(res).write.mode("overwrite").parquet(run.stage.path("row_audit"))
    return audit_counts(res)


def audit_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The row-level audit trail, written as CSV with one header line to
    ``out_dir`` (default: below the checkpoint folder)."""
    from xmlshred.operators.audit import audit_trail, read_audit_csv, write_audit_csv

    run = _run(spark, data_dir)
    trail = audit_trail(run.load())
    path = out_dir or run.stage.path("audit_csv")
    write_audit_csv(trail, path)
    return read_audit_csv(spark, path)


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from xmlshred.operators.audit import file_summary as summary

    return summary(_run(spark, data_dir).load())


def ingest_events(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """One outcome event per eligible file, appended to the event log
    ``log_dir`` (default: a new one below the checkpoint folder)."""
    from xmlshred.operators.audit import ingest_events as events

    run = _run(spark, data_dir)
    new = run.stage.put(events(run.load()).withColumn("ts", F.current_timestamp()), "ingest_events")
    new.write.mode("append").parquet(log_dir or run.stage.path("event_log"))
    return new.select("doc_id", "type", "file", "total_rows", "by_table")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per table against insert events in the audit."""
    from xmlshred.operators.audit import audit_counts

    run, stored = _stored(spark, data_dir)
    counts = views.table_row_counts(stored, run.layout).select(F.col("T").alias("table_name"), F.col("C").alias("table_rows"))
    inserts = (audit_counts(run.import_result)
               .where(F.col("event").isin("insert", "default-row-insert"))
               .groupBy(F.upper("table_name").alias("table_name")).agg(F.sum("events").alias("insert_events")))
    return (counts.join(inserts, "table_name", "left")
            .select("table_name", "table_rows", F.coalesce("insert_events", F.lit(0)).cast("bigint").alias("insert_events"))
            .withColumn("matches", F.col("table_rows") == F.col("insert_events")))


# SQL (DuckDB dialect) of the folder scan: .xml names directly in a site folder.
XML_FILE_SCAN_SQL = """
SELECT doc_id, path, length, mtime FROM xml_docs
WHERE lower(file_name) LIKE '%.xml' AND string_split(path, '/')[-2] = site
"""
