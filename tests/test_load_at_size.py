"""Loads of many documents: what Python holds at once, and what a load reads.
The documents are made up for the tests."""

import gzip
import time

import pyarrow as pa
from pyspark.sql import functions as F

from tests.test_stored_tables import LAB, _test
from xmlshred.plans.load import load, prepare
from xmlshred.plans.requisition_jobs import import_folder, stored_parents
from xmlshred.session import Stage
from xmlshred.sources.store import TableStore

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _many(spark, n):
    return spark.range(0, n, 1, 1).select(
        F.col("id").alias("doc_id"), F.format_string("/in/%05d.xml", "id").alias("path"),
        F.format_string(f"<Lab>{_test('%d', 'a', 'b')}</Lab>", "id").alias("xml"))


def test_python_gets_few_documents_at_a_time(spark):
    def sized(batches):
        for batch in batches:
            yield batch.append_column("together", pa.array([batch.num_rows] * batch.num_rows, pa.int64()))

    docs = _many(spark, 500).mapInArrow(sized, "doc_id long, path string, xml string, together long")
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, "10000")
    try:
        read = prepare(docs, LAB, stage=Stage(spark))
        assert spark.conf.get(SETTING) == "10000"
    finally:
        spark.conf.set(SETTING, before)
    assert read.agg(F.max("together")).first()[0] <= 64
    rows = read.select("doc_id", "xml", F.expr("Lab[0].LabTest[0].n").alias("n"), "well_formed").collect()
    assert len(rows) == 500 and all(r.well_formed and r.n == str(r.doc_id) and f"n='{r.doc_id}'" in r.xml for r in rows)


def test_a_load_opens_only_the_documents_of_its_part(spark, tmp_path):
    read = prepare(_many(spark, 6), LAB, stage=Stage(spark), part=F.when(F.col("doc_id") < 4, "2026-01").otherwise("2026-02"))
    one = read.where("part = '2026-01'")
    assert one.count() == 4 and all("part=2026-01" in f for f in one.select("_metadata.file_path").distinct().toPandas().file_path)
    store = TableStore(spark, str(tmp_path / "tables"), LAB)
    store.append("first", load(one, LAB, stored=store).tables())
    again = load(one, LAB, stored=store)  # adds nothing
    store.append("again", again.tables())
    assert again.rows_added().count() == 0 and store.read("LabTest").count() == 4


def test_rows_without_a_stored_parent_are_dropped_with_their_descendants(spark):
    rows = [("Lab", "l", None), ("LabTest", "t1", "l"), ("LabTest", "t2", "gone"), ("LabTestCode", "c1", "t1"),
            ("LabTestCode", "c2", "t2"), ("LabTestCode", "c3", "l")]
    added = spark.createDataFrame(rows, "table_name string, row_key string, parent_key string")
    found = {r.row_key: r.kept for r in stored_parents(added, LAB, Stage(spark)).collect()}
    assert found == {"t1": True, "t2": False, "c1": True, "c2": False, "c3": False}


def test_files_of_a_folder_are_not_stored_a_second_time(spark, tmp_path):
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/1.xml").write_text(f"<Lab>{_test(1, 'a')}</Lab>")
    places = [str(tmp_path / name) for name in ("in", "done", "failed")]
    store = TableStore(spark, str(tmp_path / "tables"), LAB)
    assert [r.total_rows for r in import_folder(spark, *places, LAB, store, str(tmp_path / "out")).collect()] == [3]
    assert (tmp_path / "done/a/1.xml").exists()
    assert "xml" not in spark.read.parquet(str(tmp_path / "out/outcomes")).columns
    trail = sorted((tmp_path / "out/audit").glob("*/[hp]*"))
    assert gzip.decompress(b"".join(f.read_bytes() for f in trail)).count(b"\n") == 4


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle")}


def test_an_import_leaves_no_shuffle_files(spark, tmp_path):
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/1.xml").write_text(f"<Lab>{_test(1, 'a')}</Lab>")
    before = _shuffle_files(spark)
    places = [str(tmp_path / name) for name in ("in", "done", "failed")]
    import_folder(spark, *places, LAB, TableStore(spark, str(tmp_path / "tables"), LAB), str(tmp_path / "out"), large=True)
    until = time.time() + 10  # Spark removes them shortly after
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
