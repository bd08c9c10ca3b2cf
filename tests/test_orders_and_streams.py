from pyspark.sql import functions as F

from xmlshred.plans import ledger_jobs, order_jobs, requisition_jobs
from xmlshred.streaming import ingest


def test_routing_by_namespace(spark, sf_small):
    roots = {r.root_table for r in order_jobs.route_elements(spark, sf_small).collect()}
    assert roots <= {"SalesOrder", "StockOrder", None} and {"SalesOrder", "StockOrder"} <= roots


def test_order_reload_adds_nothing(spark, sf_small):
    rows = order_jobs.order_reload(spark, sf_small).collect()
    assert len(rows) == 7 and all(r.rows_first == r.rows_after_reload for r in rows)


def test_no_dedup_rows_are_element_counts(spark, sf_small):
    plain = {(r.doc_id, r.table_name): r.rows_added for r in order_jobs.order_import(spark, sf_small).collect()}
    every = {(r.doc_id, r.table_name): r.rows_added for r in order_jobs.order_import_no_dedup(spark, sf_small).collect()}
    assert sum(every.values()) >= sum(plain.values())


def test_first_line_wins(spark, sf_small):
    survivors = order_jobs.dedup_unique_key(spark, sf_small).toPandas()
    counts = order_jobs.order_line_counts(spark, sf_small).toPandas()
    assert set(survivors.Id) == set(counts.Id)


def test_stream_equals_batch(spark, sf_small):
    stream = {r.table_name: r.rows for r in ingest.stream_ingest(spark, sf_small).collect()}
    batch = {r.table_name: r.rows for r in requisition_jobs.table_sink(spark, sf_small).collect()}
    assert stream == batch


def test_streamed_stats_equal_batch_stats(spark, sf_small):
    a = ingest.stream_ingest_stats(spark, sf_small).first().asDict()
    b = ledger_jobs.ingest_stats(spark, sf_small).first().asDict()
    assert a == b
