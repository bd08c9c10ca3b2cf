"""Jobs over the two-namespace order files.

The sales and stock schemas both declare a global ``Order``; roots route by
namespace to ``SalesOrder`` and ``StockOrder``.  Sales orders are unique by
``OrderNo`` and lines by their ``Id`` (an ``xs:ID``); a line's delivery is a
choice of ``Store`` or ``Ship``; ``Tag`` is a repeated simple element.
Each job takes ``(spark, data_dir)`` with ``order_docs`` and ``xsd_schemas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlshred.layout import Layout
from xmlshred.operators.audit import audit_counts, audit_trail
from xmlshred.operators.typing import LoadOptions, present, typed
from xmlshred.plans import views
from xmlshred.plans.load import LoadResult, import_batch, load, prepare
from xmlshred.plans.requisition import schema_layout
from xmlshred.session import Stage
from xmlshred.sources.store import TableStore

ORDER_SCHEMAS = ["sales", "stock"]


class OrderRun:
    """Order files of a data folder, parsed and checked once per options; other
    ``docs`` and another ``layout`` may take the place of the folder's."""

    def __init__(self, spark: SparkSession, data_dir: str, opts: LoadOptions = LoadOptions(),
                 docs: DataFrame | None = None, layout: Layout | None = None):
        self.spark = spark
        self.opts = opts
        self.layout = layout or schema_layout(spark, f"{data_dir}/xsd_schemas.parquet", ORDER_SCHEMAS)
        self.stage = Stage(spark)
        docs = spark.read.parquet(f"{data_dir}/order_docs.parquet") if docs is None else docs
        self.checked = prepare(docs, self.layout, opts, self.stage)

    def load(self, stored: TableStore | None = None, exclude_batch: str | None = None) -> LoadResult:
        return load(self.checked, self.layout, self.opts, stored, exclude_batch)

    def stored_tables(self) -> dict[str, DataFrame]:
        if "stored" not in self.__dict__:
            st = TableStore(self.spark, self.stage.path("tables"), self.layout)
            st.append("1", self.load(st, "1").tables())
            self.stored = {t: st.read(t) for t in self.layout.tables}
        return self.stored


def _run(spark, data_dir, opts: LoadOptions = LoadOptions()) -> OrderRun:
    return OrderRun(spark, data_dir, opts)


def import_orders(run: OrderRun) -> LoadResult:
    """Write the tables of a run; quarantine failed files with their error."""
    store = TableStore(run.spark, run.stage.path("import"), run.layout)
    return import_batch(run.load(store, "import"), store, "import", run.stage.path("import_out"))


def order_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the order files: roots routed by namespace, the seven tables
    written, failed files quarantined with their error; report the rows each
    passing file added per table."""
    return import_orders(_run(spark, data_dir)).rows_added()


def article_register(run: OrderRun) -> DataFrame:
    """Write order lines into a register in which several columns of a line are
    unique, children of skipped lines below the line that was stored.

    A row for each line: the key in which a stored line matched it (null if it
    is stored itself) and the line it joins."""
    res = import_orders(run)
    line_pos = lambda at: F.col(f"{at}._path")[1]
    return res.matches["SalesOrderLine"].select(
        "at.doc_id", line_pos("at").alias("line_pos"), "matched_by",
        F.col("kept.at.doc_id").alias("kept_doc_id"), line_pos("kept.at").alias("kept_line_pos"))


def order_import_no_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, LoadOptions(dedup=False)).load().rows_added()


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each order file: imported or error, with its message."""
    return _run(spark, data_dir).load().outcomes().select("doc_id", "path", "status", "error")


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load decisions of the order import per passing file, event and table;
    the row-level audit trail is written alongside."""
    run = _run(spark, data_dir)
    res = run.load()
    run.stage.put(audit_trail(res), "audit")
    return audit_counts(res)


def order_date_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders whose date is given but is no calendar date.  Each such
    file fails its load, so the list names what senders have to correct."""
    run = _run(spark, data_dir)
    placed = run.layout.table("SalesOrder").column("Placed")
    orders = run.checked.select("doc_id", F.explode("SalesOrder").alias("o"))
    return orders.where(f"{present(placed, 'o.Placed')} AND ({typed(placed, 'o.Placed')}) IS NULL").select(
        "doc_id", F.coalesce("o.OrderNo", F.lit("")).alias("OrderNo"), "o.Placed")


def order_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    store = TableStore(spark, run.stage.path("reload"), run.layout)
    store.append("first", run.load(store, "first").tables())
    first = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    store.append("second", run.load(store, "second").tables())
    after = views.table_row_counts({t: store.read(t) for t in run.layout.tables}, run.layout)
    names = {t.upper(): t for t in run.layout.tables}
    name = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return (first.withColumnRenamed("C", "rows_first").join(after.withColumnRenamed("C", "rows_after_reload"), "T")
            .select(name[F.col("T")].alias("table_name"), "rows_first", "rows_after_reload"))


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    v = views.child_counts(run.stored_tables(), run.layout, "SalesOrderLine")
    return v.select("Id", "Sku", "SalesOrderLineTagCount", "SalesOrderLineDeliveryCount")


def route_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run(spark, data_dir).checked
    return d.select("doc_id", F.when(F.col("well_formed"), F.col("root_table")).alias("root_table"))


def _lines(spark, data_dir) -> DataFrame:
    orders = _run(spark, data_dir).checked.select("doc_id", F.explode("SalesOrder").alias("o"))
    return orders.select("doc_id", F.col("o.Placed").alias("_placed"), F.explode("o.SalesOrderLine").alias("l"))


def choice_discriminators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which branch each delivery took; Ship rows carry their branch name."""
    lines = _lines(spark, data_dir)
    d = lines.select("doc_id", F.col("l._pos").alias("line_pos"), F.col("l.Id").alias("line_id"),
                     F.explode("l.SalesOrderLineDelivery").alias("d"))
    return d.select("doc_id", "line_pos", "line_id", F.col("d._choice").alias("ChoiceOption"),
                    F.col("d.Store").alias("Store"),
                    F.when(F.size("d.SalesOrderLineDeliveryShip") > 0, F.lit("Ship")).alias("ship_option"))


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    t = lines.select("doc_id", F.col("l._pos").alias("line_pos"), F.explode("l.SalesOrderLineTag").alias("t"))
    return t.select("doc_id", "line_pos", F.col("t._pos").alias("tag_pos"), F.col("t.Tag").alias("Tag"))


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's Qty, Price and its order's Placed date, typed; a value
    that is present but not of its lexical form sets cast_failed."""
    run = _run(spark, data_dir)
    line = run.layout.table("SalesOrderLine")
    order = run.layout.table("SalesOrder")
    lines = _lines(spark, data_dir)
    cols = {"Qty": (line.column("Qty"), "l.Qty"), "Price": (line.column("Price"), "l.Price"),
            "Placed": (order.column("Placed"), "_placed")}
    out = [F.expr(typed(c, raw)).alias(n) for n, (c, raw) in cols.items()]
    failed = F.expr(" OR ".join(f"({present(c, raw)} AND ({typed(c, raw)}) IS NULL)" for c, raw in cols.values()))
    return lines.select("doc_id", F.col("l._pos").alias("line_pos"), *out, failed.alias("cast_failed"))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _run(spark, data_dir).load()
    parts = [res.rows[t].select("doc_id", F.explode("_violations").alias("v")).where(F.col("v.rule") == "length")
             for t in res.layout.tables]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("doc_id", F.col("v.table_name").alias("table_name"), F.col("v.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("violations")))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _run(spark, data_dir).load()
    rows = res.rows["SalesOrderLine"]
    v = rows.select("doc_id", F.col("_path")[1].alias("line_pos"), "Qty", "Price",
                    F.explode("_violations").alias("v")).where(F.col("v.rule") == "range")
    value = F.when(F.col("v.column_name") == "Qty", F.col("Qty").cast("string")) \
             .otherwise(F.col("Price").cast("decimal(38,2)").cast("string"))
    return v.select("doc_id", "line_pos", F.col("v.column_name").alias("column_name"), value.alias("value"))


def _unique_values(res: LoadResult) -> DataFrame:
    lines = res.rows["SalesOrderLine"].where("_doc_ok").select(
        F.lit("Id").alias("column_name"), F.col("Id").alias("value"), "doc_id", "_file_order")
    orders = res.rows["SalesOrder"].where("_doc_ok").select(
        F.lit("OrderNo").alias("column_name"), F.col("OrderNo").alias("value"), "doc_id", "_file_order")
    return lines.unionByName(orders).where(F.col("value").isNotNull())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-key values occurring more than once across passing files."""
    res = _run(spark, data_dir).load()
    u = _unique_values(res)
    return (u.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("doc_id").alias("docs"),
                 F.min(F.struct("_file_order", "doc_id")).alias("f"))
            .where("occurrences > 1")
            .select("column_name", "value", "occurrences", "docs", F.col("f.doc_id").alias("first_doc_id")))


def dedup_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line Id the surviving (first) line and how many lines had it."""
    res = _run(spark, data_dir).load()
    lines = res.passing("SalesOrderLine")
    return (lines.groupBy("Id").agg(
        F.min_by(F.struct("doc_id", F.col("_path")[1].alias("line_pos"), "Sku"),
                 F.struct("_file_order", "doc_id", "_path")).alias("w"),
        F.count(F.lit(1)).alias("seen"))
        .select("Id", "w.doc_id", "w.line_pos", "w.Sku", "seen"))


def reparent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """For line Ids held by several lines: the children gathered under the
    surviving line, deduplicated there."""
    res = _run(spark, data_dir).load()
    line = res.layout.table("SalesOrderLine")
    lines = res.passing(line.name).groupBy(line.key).agg(F.count(F.lit(1)).alias("lines"), F.first("Id").alias("Id")) \
        .where("lines > 1")
    tags = res.passing("SalesOrderLineTag").groupBy(F.col(line.key)).agg(
        F.count_distinct("SalesOrderLineTagId").alias("tag_rows"))
    dels = res.passing("SalesOrderLineDelivery").groupBy(F.col(line.key)).agg(
        F.count_distinct("SalesOrderLineDeliveryId").alias("delivery_rows"))
    return (lines.join(tags, line.key, "left").join(dels, line.key, "left")
            .select("Id", "lines", F.coalesce("tag_rows", F.lit(0)).alias("tag_rows"),
                    F.coalesce("delivery_rows", F.lit(0)).alias("delivery_rows")))
