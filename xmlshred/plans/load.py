"""The load: documents in, typed, keyed, deduplicated table rows out.

    docs -> parse (walker) -> document checks -> stage -> shred -> reject
         -> deduplicate -> skip stored -> rows to append

* **Document checks** run on the nested document: a file with any violation,
  or one that is not well-formed, fails whole.  This needs no shuffle.
* **Rejection** keeps only rows of passing files, so a rejected file never
  supplies a surviving row.
* **Deduplication** is one ``groupBy`` over the keys of all tables, read in one
  pass: the first row by (lower-cased path, document, position) wins.  Partial
  aggregation collapses repeated keys before the shuffle, so a key held by
  a third of all rows costs one row per map task.  The winners are written once;
  tables, counts, events and the audit take their rows from them.
* **Stored rows** are skipped by key, or by their root's key where that says as
  much.  The load reads only the buckets of the store's key index that its own
  keys fall into.  Onto rows of an older layout, every row goes by its own key.
* With deduplication off, every element of a passing file is a row, and a
  file fails when it repeats a unique key or holds one an earlier passing
  file holds.

Files are ordered by lower-cased path, then by element position.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlshred.layout import Layout, Table
from xmlshred.operators.shred import element_keys, looked_up_by, shred, unique_key_hashes, unique_keys
from xmlshred.operators.typing import VIOLATION_SQL, LoadOptions, nested_violations, q
from xmlshred.operators.unique_keys import surviving_rows
from xmlshred.session import Stage, small_batches, spread
from xmlshred.sources.large_documents import PIECE_BYTES, large_files, parse_large_files
from xmlshred.sources.store import CODEC, TableStore
from xmlshred.sources.walker import parse_documents

ORDER = ["_file_order", "doc_id", "_path"]


def limit_constraint_inference(spark) -> None:
    """Turn off Catalyst's constraint propagation for this session.

    Table rows are wide projections of one exploded struct (dozens of
    aliases over ``_r``); inferring constraints through them grows
    combinatorially and can exhaust the driver's memory while planning.
    Filters are still pushed down; only derived ``isnotnull`` filters are
    not inferred."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def check_documents(parsed: DataFrame, layout: Layout, opts: LoadOptions) -> DataFrame:
    """Add ``_doc_violations`` and ``_doc_ok`` to parsed documents."""
    roots = dict.fromkeys(layout.roots.values())
    parts = [f"coalesce(flatten(transform({q(r)}, r -> {nested_violations(layout, layout.tables[r], 'r', opts)})), "
             f"CAST(array() AS {VIOLATION_SQL}))" for r in roots]
    viol = F.expr(parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})")
    ok = (F.col("well_formed") & F.col("root_table").isNotNull() & F.col("error").isNull()
          & (F.size(F.col("_doc_violations")) == 0))
    return parsed.withColumn("_doc_violations", viol).withColumn("_doc_ok", F.coalesce(ok, F.lit(False)))


def prepare(docs: DataFrame, layout: Layout, opts: LoadOptions = LoadOptions(),
            stage: Stage | None = None, text_col: str = "xml",
            order: Column | None = None, content: Column | None = None, part: Column | None = None,
            keep_text: bool = True) -> DataFrame:
    """Parse and check documents once; stage the result when a stage is given.

    ``docs`` needs ``doc_id``, ``path`` and the document text; other columns
    (``file_name``, ``mtime``, ...) are carried along.  Documents count as loaded
    in the order of the string ``order`` (default: the lower-cased path), and
    are the same document if ``content`` (default: the text) is equal.  Staged
    documents lie in a folder for each value of the string ``part``, if given, which
    becomes the column ``part``: a load of one part opens no other.  Without
    ``keep_text`` the result has no text, for documents that lie in files anyway."""
    d = docs.withColumn("_content_sha", F.sha2(F.col(text_col) if content is None else content, 256)) \
            .withColumn("_file_order", F.lower(F.col("path")) if order is None else order)
    d = spread(d, "doc_id")
    parsed = parse_documents(d, layout, text_col=text_col, carry=[c for c in d.columns if keep_text or c != text_col])
    checked = check_documents(parsed, layout, opts)
    if part is not None:
        checked = checked.withColumn("part", part)
    if stage is not None:
        with small_batches(docs.sparkSession):
            return stage.put(checked, "documents", None if part is None else ["part"], CODEC)
    return checked


def prepare_large(spark: SparkSession, folder: str, layout: Layout, opts: LoadOptions, stage: Stage,
                  piece_bytes: int = PIECE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Parse and check the files in ``folder``/<sender>/, of any size.

    Returns the documents, a row each, and their pieces.  One fault in any piece
    fails the document.  Its message counts the violations of one piece."""
    pieces = stage.put(parse_large_files(spark, folder, layout, piece_bytes), "pieces", codec=CODEC)
    whole = pieces.groupBy("doc_id").agg(F.sum("unknown_elements").alias("unknown_elements"), F.first("root_table", ignorenulls=True).alias("root_table"))
    ends = pieces.where("well_formed IS NOT NULL")
    own = {}  # the root's own values are complete in the last piece
    for t in map(layout.table, dict.fromkeys(layout.roots.values())):
        if t.columns:
            last = F.when(F.col("_own_root"), F.col(t.name)[0])
            ends = ends.withColumn(f"_last_{t.name}", last.dropFields(*t.children.values()) if t.children else last)
            own[t.name] = [c for c in ends.schema[f"_last_{t.name}"].dataType.names if c != "_pos"]
    ends = ends.select("doc_id", "well_formed", "error", "_content_sha", *[f"_last_{n}" for n in own])
    parts = pieces.drop("well_formed", "error", "_content_sha", "_own_root").join(ends, "doc_id")
    for name, fields in own.items():
        def completed(row: Column) -> Column:
            for c in fields:
                row = row.withField(q(c), F.col(f"_last_{name}")[c])
            return row
        parts = parts.withColumn(name, F.when(F.col(f"_last_{name}").isNull(), F.col(name)).otherwise(F.transform(name, completed))).drop(f"_last_{name}")
    faults = check_documents(parts, layout, opts).where(F.size("_doc_violations") > 0).groupBy("doc_id").agg(F.first("_doc_violations").alias("_doc_violations"))
    documents = large_files(spark, folder).join(whole, "doc_id").join(ends.select("doc_id", "well_formed", "error"), "doc_id") \
        .join(faults, "doc_id", "left").withColumns({
            "_doc_violations": F.coalesce("_doc_violations", F.array().cast(VIOLATION_SQL)), "_file_order": F.lower("path")})
    documents = stage.put(documents.withColumn("_doc_ok", F.col("well_formed") & F.col("error").isNull() & (F.size("_doc_violations") == 0)), "documents")
    return documents, parts.join(documents.select("doc_id", "_file_order", "_doc_ok"), "doc_id")


def _error_message() -> F.Column:
    first = F.col("_doc_violations")[0]
    n = F.size("_doc_violations")
    viol = F.concat(F.lit("violation of rule "), first["rule"], F.lit(" in "), first["table_name"],
                    F.lit("."), first["column_name"],
                    F.when(n > 1, F.concat(F.lit(" and "), (n - 1).cast("string"), F.lit(" more")))
                    .otherwise(F.lit("")))
    return F.when(F.col("error").isNotNull(), F.col("error")) \
            .when(F.size("_doc_violations") > 0, viol)


@dataclass
class LoadResult:
    layout: Layout
    opts: LoadOptions
    documents: DataFrame  # checked documents (one row per document)
    pieces: DataFrame  # the same, but several rows for a large document
    rows: dict[str, DataFrame]  # every element row, before rejection and dedup
    key_failures: DataFrame | None = None  # documents failing unique keys (dedup off)
    stored: TableStore | None = None
    exclude_batch: str | None = None
    added: DataFrame | None = None  # (table_name, row_key, doc_id, _path, _file_order) of rows added
    staged: bool = False
    matches: dict[str, DataFrame] = field(default_factory=dict)  # of tables with several unique keys

    def outcomes(self, *more: str) -> DataFrame:
        """Per document: doc_id, path, status ('imported' or 'error'), error,
        and the document columns ``more``."""
        d = self.documents
        ok = F.col("_doc_ok")
        err = _error_message()
        if self.key_failures is not None:
            d = d.join(self.key_failures.withColumn("_key_fail", F.lit(True)), "doc_id", "left")
            ok = ok & F.col("_key_fail").isNull()
            err = F.coalesce(err, F.when(F.col("_key_fail"), F.lit("unique key repeated")))
        extra = [c for c in ("file_name", "mtime", "length") if c in d.columns]
        return d.select("doc_id", "path", *extra, *more,
                        F.when(ok, "imported").otherwise("error").alias("status"),
                        F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(err, F.lit("not loaded"))).alias("error"))

    def tables(self) -> dict[str, DataFrame]:
        """Model columns of the rows to append, per table."""
        return {t.name: self.new[t.name].select(*t.model_columns) for t in self.layout.tables.values()}

    def rows_added(self) -> DataFrame:
        """(doc_id, table_name, rows_added) for rows_added > 0."""
        return self.added.groupBy("doc_id", "table_name").agg(F.count(F.lit(1)).alias("rows_added"))

    def stage_added(self) -> None:
        """Write which rows this load adds, once, for all that ask for it."""
        if not self.staged:
            self.added, self.staged = Stage(self.documents.sparkSession).put(self.added, "added", ["table_name"], CODEC), True

    @cached_property
    def winners(self) -> dict[str, DataFrame]:
        """Per table the key and position of each row that this load adds."""
        self.stage_added()
        return {t.name: self.added.where(F.col("table_name") == t.name).drop("table_name").withColumnRenamed("row_key", t.key)
                for t in self.layout.tables.values()}

    @cached_property
    def new(self) -> dict[str, DataFrame]:
        """Per table the rows that this load adds, with their position."""
        columns = lambda t: [*t.model_columns, "doc_id", "_path", "_file_order"]
        if not self.opts.dedup:
            return {t.name: self.passing(t.name).select(*columns(t)) for t in self.layout.tables.values()}
        return {t.name: self.passing(t.name).join(self.winners[t.name].select(t.key, "doc_id", "_path"), [t.key, "doc_id", "_path"], "left_semi")
                .select(*columns(t)) for t in self.layout.tables.values()}

    def element_rows(self) -> DataFrame:
        """(doc_id, table_name, element_rows) for every parsed element."""
        parts = [self.rows[t].groupBy("doc_id").agg(F.count("*").alias("element_rows"))
                 .select("doc_id", F.lit(t).alias("table_name"), "element_rows")
                 for t in self.layout.tables]
        return reduce(DataFrame.unionByName, parts)

    def _of_passing(self, df: DataFrame) -> DataFrame:
        df = df.where("_doc_ok")
        return df if self.key_failures is None else df.join(self.key_failures, "doc_id", "left_anti")

    def passing(self, table: str) -> DataFrame:
        """Element rows of passing files, before deduplication."""
        return self._of_passing(self.rows[table])

    def deliveries(self) -> DataFrame:
        """``doc_id`` and ``row_key`` of the root rows of passing files, stored before or not."""
        roots = [t for t in self.layout.tables.values() if t.parent is None]
        return reduce(DataFrame.union, [self.passing(t.name).select("doc_id", F.col(t.key).alias("row_key")) for t in roots])

    def passing_documents(self) -> DataFrame:
        return self._of_passing(self.documents)

    def passing_pieces(self) -> DataFrame:
        return self._of_passing(self.pieces)


def _unique_key_failures(rows: dict[str, DataFrame], layout: Layout) -> DataFrame | None:
    """Documents that, with deduplication off, repeat a unique key or hold a
    key an earlier file (lower-cased path order) already holds.  Only files
    that pass every other check take part."""
    parts = []
    for t in layout.tables.values():
        for k in unique_keys(t):
            r = rows[t.name].where("_doc_ok")
            for name in k:
                r = r.where(F.col(name).isNotNull())
            kcols = list(k)
            per_doc = r.groupBy("doc_id", "_file_order", *kcols).agg(F.count("*").alias("n"))
            first = per_doc.groupBy(*kcols).agg(F.min(F.struct("_file_order", "doc_id")).alias("first"))
            j = per_doc.join(first, kcols)
            parts.append(j.where((F.col("n") > 1) | (F.col("doc_id") != F.col("first.doc_id"))).select("doc_id"))
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts).distinct()


def _matched_rows(t: Table, rows: DataFrame, opts: LoadOptions, stored: TableStore | None, exclude_batch: str | None) -> DataFrame:
    """For each row of a passing file with a unique key its place ``at``, the key
    ``matched_by`` in which a stored row is before it, and that row, ``kept``."""
    names = [f"unique {'|'.join(k)}" for k in unique_keys(t)]
    hashes = [F.expr(h).alias(n) for h, n in zip(unique_key_hashes(t, opts), names)]
    place = F.struct(F.lit(1).alias("loaded"), *ORDER).alias("at")
    keyed = rows.where("_doc_ok").select(place, F.col(t.key).alias("row_key"), *hashes)
    if stored is not None:
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ORDER[1:]]
        before = F.struct(F.lit(0).alias("loaded"), F.col(t.key).alias(ORDER[0]), *empty).alias("at")
        keyed = keyed.union(stored.read(t.name, exclude_batch).select(before, F.col(t.key).alias("row_key"), *hashes))
    stage = Stage(rows.sparkSession)
    found = surviving_rows(keyed.where(F.coalesce(*names).isNotNull()), names, stage).where("at.loaded = 1")
    return stage.put(found.withColumn("matched_by", F.substring_index("matched_by", " ", -1)), "matched")


def load(checked: DataFrame, layout: Layout, opts: LoadOptions = LoadOptions(),
         stored: TableStore | None = None, exclude_batch: str | None = None, documents: DataFrame | None = None,
         parents: bool = False) -> LoadResult:
    """Plan a load of checked documents onto ``stored`` (or empty tables).
    If ``checked`` holds pieces of documents, ``documents`` has a row for each whole one.
    With ``parents``, the result's ``added`` tells each row's ``parent_key`` too."""
    limit_constraint_inference(checked.sparkSession)
    matches: dict[str, DataFrame] = {}

    def rekey(t: Table, rows: DataFrame) -> DataFrame:
        """Rows of a table with several unique keys take the key of the row they join."""
        if not opts.dedup or len(unique_keys(t)) < 2:
            return rows
        matches[t.name] = _matched_rows(t, rows, opts, stored, exclude_batch)
        kept = matches[t.name].select("at.doc_id", "at._path", F.col("kept.row_key").alias("_kept"))
        return rows.join(kept, ["doc_id", "_path"], "left").withColumn(t.key, F.coalesce("_kept", t.key)).select(*rows.columns)

    frames = shred(checked, layout, opts, rekey)
    rows = {name: df.drop("_r") for name, df in frames.items()}
    if documents is not None:  # each piece of a document has its root
        rows |= {name: df.dropDuplicates(["doc_id", "_path"]) for name, df in rows.items() if layout.table(name).parent is None}
    key_failures = None if opts.dedup else _unique_key_failures(rows, layout)
    result = LoadResult(layout, opts, checked if documents is None else documents, checked, rows, key_failures, stored=stored, exclude_batch=exclude_batch, matches=matches)
    if matches or (documents is not None and not opts.dedup):  # keys that a document alone does not give
        keys = reduce(DataFrame.unionByName, [
            df.select(F.lit(t).alias("table_name"), F.col(layout.tables[t].key).alias("row_key"), F.lit(None).cast("string").alias("root_key"), "_doc_ok", *ORDER,
                      (F.col(layout.tables[t].parent_key) if layout.tables[t].parent else F.lit(None).cast("string")).alias("parent_key"))
            for t, df in rows.items()])
    else:
        keys = element_keys(checked, layout, opts)
    result.added = _first_rows(result, keys, [*ORDER, "parent_key"] if parents else ORDER)
    return result


def _first_rows(result: LoadResult, keys: DataFrame, told: list[str]) -> DataFrame:
    """Which of the elements in ``keys`` the load adds, with the columns ``told``:
    those of ``ORDER`` first."""
    passing = result._of_passing(keys)
    if not result.opts.dedup:
        return passing.select("table_name", "row_key", *told)
    first = passing.groupBy("table_name", "row_key").agg(F.min(F.struct(*told)).alias("_w"), F.min("root_key").alias("root_key"))
    first = first.select("table_name", "row_key", "root_key", "_w.*")
    stored, layout, batch = result.stored, result.layout, result.exclude_batch
    if stored is None or not stored.has_batches(batch):
        return first.select("table_name", "row_key", *told)
    same = stored.of_one_layout(batch)
    by = looked_up_by(layout) if same else {t: t for t in layout.tables}
    below = F.col("table_name").isin([t for t, other in by.items() if other != t])
    first = Stage(first.sparkSession).put(first.select(
        F.struct("table_name", "row_key", *told).alias("row"), F.coalesce(*[F.when(F.col("table_name") == t, other) for t, other in by.items()]).alias("table_name"),
        F.when(below, F.col("root_key")).otherwise(F.col("row_key")).alias("row_key")), "first", codec=CODEC)
    if same:
        known = stored.indexed_keys(first, batch)
    else:
        known = reduce(DataFrame.union, [stored.keys(t.name, batch).select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"))
                                         for t in layout.tables.values()])
    return first.join(known, ["table_name", "row_key"], "left_anti").select("row.*")


def load_docs(docs: DataFrame, layout: Layout, opts: LoadOptions = LoadOptions(),
              stored: TableStore | None = None, stage: Stage | None = None) -> LoadResult:
    """Parse, check and plan a load in one call."""
    return load(prepare(docs, layout, opts, stage), layout, opts, stored)


def write_outcomes(result: LoadResult, folder: str) -> None:
    """Write each document with its outcome, an area for each status.  Documents
    without a column for their text stay in their files."""
    result.outcomes(*{"xml"}.intersection(result.documents.columns)).write.mode("overwrite").partitionBy("status").parquet(folder)


def import_batch(result: LoadResult, store: TableStore, batch_id: str, out_root: str,
                 copies: DataFrame | None = None) -> LoadResult:
    """Carry out a planned load as one batch:

    1. append the new rows to the stored tables (visible once committed);
    2. write each file with its outcome to separate areas
       (``outcomes/batch_id=<id>/status=imported`` and ``.../status=error``),
       failed ones with their error message, so that they can be mended there;
    3. write the row-level audit trail as compressed CSV;
    4. add one outcome event per file to the JSON-lines event log, and the events
       of remote ``copies`` (ts, type, source, dest);
    5. store the batch's totals, and rewrite the running statistics from the
       totals of all batches.

    Every output of a batch lives under its batch id and is rewritten whole,
    so replaying a batch after a failure leaves one copy of each row."""
    from xmlshred.operators import audit

    spark = result.documents.sparkSession
    result.stage_added()
    store.append(batch_id, result.tables(), deliveries=result.deliveries())
    write_outcomes(result, f"{out_root}/outcomes/batch_id={batch_id}")
    audit.write_audit_csv(audit.audit_trail(result), f"{out_root}/audit/batch_id={batch_id}", compressed=True)
    events = audit.ingest_events(result).withColumn("ts", F.current_timestamp().cast("timestamp_ntz")).select(
        "ts", "type", "file", F.col("total_rows").alias("totalRows"), F.col("by_table").alias("byTable"), "error")
    if copies is not None:
        events = events.unionByName(copies, allowMissingColumns=True)
    events.write.mode("overwrite").json(f"{out_root}/events/batch_id={batch_id}")
    log = spark.read.schema("ts timestamp_ntz, type string, file string, totalRows bigint, "
                            "byTable map<string,bigint>, error string").json(f"{out_root}/events/batch_id={batch_id}")
    log = log.select("ts", "type", "file", F.col("totalRows").alias("total_rows"),
                     F.expr("transform(map_entries(byTable), e -> named_struct('table_name', e.key, "
                            "'rows', e.value))").alias("by_table"),
                     F.monotonically_increasing_id().alias("event_id"))
    for name, totals in zip(("by_type", "by_table"), audit.stats_parts(log)):
        totals.write.mode("overwrite").parquet(f"{out_root}/totals/{name}/batch_id={batch_id}")
    audit.stored_stats(spark, f"{out_root}/totals").write.mode("overwrite").parquet(f"{out_root}/stats")
    return result
