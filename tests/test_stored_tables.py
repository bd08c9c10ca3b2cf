"""The key index, withdrawals and newer layouts of stored tables, over small
documents that are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from xmlshred.layout import build_layout
from xmlshred.plans.load import load_docs
from xmlshred.plans.withdrawal import withdraw_files
from xmlshred.sources import store as stores
from xmlshred.sources.store import TableStore

XSD = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="Lab"><xs:complexType><xs:sequence>
<xs:element name="Test" maxOccurs="unbounded"><xs:complexType><xs:sequence>{leaf}
  <xs:element name="Code" minOccurs="0" maxOccurs="unbounded"><xs:complexType><xs:attribute name="c" type="xs:string"/></xs:complexType></xs:element>{table}
</xs:sequence><xs:attribute name="n" type="{type}"/></xs:complexType></xs:element></xs:sequence></xs:complexType></xs:element></xs:schema>"""
LAB = build_layout([(XSD.format(leaf="", table="", type="xs:string"), None)])
NEWER = build_layout([(XSD.format(
    type="xs:string", leaf="<xs:element name='By' type='xs:string' minOccurs='0'/>",
    table="<xs:element name='Note' minOccurs='0' maxOccurs='unbounded'><xs:complexType><xs:attribute name='t' type='xs:string'/></xs:complexType></xs:element>"), None)])


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + k, f"/in/{first + k:04}.xml", t) for k, t in enumerate(texts)], "doc_id long, path string, xml string")


def _test(n, *codes):
    return f"<Test n='{n}'>{''.join(f'<Code c={c!r}/>' for c in codes)}</Test>"


def _rows(store):
    return {t: sorted(map(tuple, store.read(t).collect())) for t in store.layout.tables}


def _load(store, name, docs, layout=LAB):
    res = load_docs(docs, layout, stored=store)
    res.stage_added()
    store.append(name, res.tables(), deliveries=res.deliveries())
    return res


def test_a_load_opens_only_the_buckets_of_its_keys(spark, tmp_path, monkeypatch):
    """The bytes that a batch of one file reads stay flat while the store grows tenfold."""
    monkeypatch.setattr(stores, "BUCKET_KEYS", 8)
    read = []
    for size in (200, 2000):
        store = TableStore(spark, f"{tmp_path}/{size}", LAB)
        docs = _docs(spark, [f"<Lab>{_test(k)}</Lab>" for k in range(size)])
        _load(store, "old", docs)
        root = store.read("Lab").select(F.col("LabId").alias("row_key")).limit(1)
        found = store.indexed_keys(root)
        files = {r.f for r in found.select(F.input_file_name().alias("f")).distinct().collect()}
        read.append(found.count())
        assert len(files) == 1 and root.join(found, "row_key").count() == 1
        assert load_docs(docs, LAB, stored=store).rows_added().isEmpty()
        more = load_docs(_docs(spark, [f"<Lab>{_test(5)}</Lab>", f"<Lab>{_test('new')}</Lab>"], 9000), LAB, stored=store)
        assert {(r.doc_id, r.table_name, r.rows_added) for r in more.rows_added().collect()} == {(9001, "Lab", 1), (9001, "LabTest", 1)}
    assert max(read) <= 30


def test_withdrawn_files_leave_the_rows_of_a_load_without_them(spark, tmp_path):
    some = random.Random(5)
    texts = [f"<Lab>{''.join(_test(some.randrange(3), *some.choices('ab', k=some.randrange(3))) for _ in range(some.randrange(1, 3)))}</Lab>" for _ in range(24)]
    texts += ["<Lab><cut", texts[0], texts[0], texts[5]]
    docs = _docs(spark, texts)
    store = TableStore(spark, f"{tmp_path}/all", LAB)
    withdraw_files(store, docs)  # nothing stored yet
    for name, part in (("1", docs.where("doc_id % 2 = 0")), ("2", docs.where("doc_id % 2 = 1"))):
        _load(store, name, part)
    full = _rows(store)
    for n, wrong in enumerate(["doc_id IN (0, 3, 24)", "doc_id % 3 = 1", "doc_id IN (0, 3, 24) OR doc_id % 3 = 1"]):
        withdraw_files(store, docs.where(wrong))
        gone = "doc_id IN (0, 3, 24)" if n == 0 else "doc_id IN (0, 3, 24) OR doc_id % 3 = 1"
        rest = TableStore(spark, f"{tmp_path}/rest-{n}", LAB)
        _load(rest, "1", docs.where(f"NOT ({gone})"))
        assert _rows(store) == _rows(rest)
    batches = store.batches()
    withdraw_files(store, docs.where(gone))
    assert store.batches() == batches
    store.compact()
    _load(store, "again", docs.where(gone))
    assert _rows(store) == full


def test_withdrawal_refuses_what_it_cannot_know(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/a", LAB)
    docs = _docs(spark, [f"<Lab>{_test(1)}</Lab>"])
    store.append("1", load_docs(docs, LAB).tables())
    with pytest.raises(ValueError, match="no record"):
        withdraw_files(store, docs)
    unique = build_layout([(XSD.format(leaf="", table="", type="xs:ID"), None)])
    with pytest.raises(ValueError, match="unique keys"):
        withdraw_files(TableStore(spark, f"{tmp_path}/b", unique), docs)


def test_stored_rows_stay_when_the_schema_grows(spark, tmp_path):
    same, other = f"<Lab>{_test(1, 'a')}</Lab>", "<Lab><Test n='2'><By>me</By><Code c='a'/><Note t='x'/></Test></Lab>"
    old = TableStore(spark, f"{tmp_path}/t", LAB)
    _load(old, "1", _docs(spark, [same, other]))
    before = _rows(old)
    store = TableStore(spark, old.root, NEWER)
    assert _rows(store)["LabTestNote"] == [] and {r.By for r in store.read("LabTest").collect()} == {None}
    res = _load(store, "2", _docs(spark, [same, other], 10), NEWER)
    # what the first version did not know makes a row a new one, with its children; its root is stored
    assert {(r.doc_id, r.table_name, r.rows_added) for r in res.rows_added().collect()} == {(11, "LabTest", 1), (11, "LabTestCode", 1), (11, "LabTestNote", 1)}
    assert {t: set(rows) <= set(_rows(old)[t]) for t, rows in before.items()} == dict.fromkeys(LAB.tables, True)
    store.compact()
    assert load_docs(_docs(spark, [same, other], 20), NEWER, stored=store).rows_added().isEmpty()
    fresh = load_docs(_docs(spark, [same.replace("1", "3")], 30), NEWER, stored=store)
    assert json.loads(fresh.rows_added().toPandas().set_index("table_name").rows_added.to_json()) == {"Lab": 1, "LabTest": 1, "LabTestCode": 1}
