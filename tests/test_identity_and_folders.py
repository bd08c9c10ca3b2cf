"""Unique keys, identity constraints, envelopes and encodings over small
documents, which are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from xmlshred.layout import build_layout
from xmlshred.operators.audit import audit_counts
from xmlshred.operators.identity import identity_violations
from xmlshred.operators.unique_keys import surviving_rows
from xmlshred.plans.load import import_batch, load_docs, prepare
from xmlshred.session import Stage
from xmlshred.sources.files import document_text, move_files, read_folder
from xmlshred.sources.store import TableStore

XSD = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="{root}"><xs:complexType><xs:sequence>{body}
</xs:sequence>{more}</xs:complexType>{rules}</xs:element></xs:schema>"""
SHELF = build_layout([(XSD.format(root="Shelf", more="", rules="", body="""
  <xs:element name="Book" maxOccurs="unbounded"><xs:complexType><xs:sequence>
    <xs:element name="Page" maxOccurs="unbounded"><xs:complexType><xs:attribute name="No" type="xs:int"/></xs:complexType></xs:element>
    <xs:element name="Note" minOccurs="0" maxOccurs="unbounded"><xs:complexType><xs:sequence><xs:element name="On" type="xs:int"/></xs:sequence></xs:complexType></xs:element>
    </xs:sequence><xs:attribute name="Title" type="xs:string"/></xs:complexType>
    <xs:key name="PageKey"><xs:selector xpath="Page"/><xs:field xpath="@No"/></xs:key>
    <xs:keyref name="NotePage" refer="PageKey"><xs:selector xpath="Note"/><xs:field xpath="On"/></xs:keyref>
  </xs:element>""").replace("</xs:complexType></xs:element></xs:schema>", """</xs:complexType>
  <xs:unique name="Titles"><xs:selector xpath=".//Book"/><xs:field xpath="@Title"/></xs:unique></xs:element></xs:schema>"""), None)])
GOODS = build_layout([(XSD.format(root="Order", rules="", more="", body="""
  <xs:element name="Line" maxOccurs="unbounded"><xs:complexType><xs:sequence><xs:element name="Tag" type="xs:string" maxOccurs="unbounded"/></xs:sequence>
    <xs:attribute name="id" type="xs:ID"/><xs:attribute name="sku" type="xs:ID"/></xs:complexType></xs:element>"""), None)])


def _docs(spark, texts):
    return spark.createDataFrame([(k, f"/in/{k:04}.xml", t) for k, t in enumerate(texts)], "doc_id long, path string, xml string")


def _one_by_one(rows):
    """What a loop over (id, sku) pairs stores: for each the key that matched and the row it joins."""
    by_key, out = [{}, {}], []
    for n, keys in enumerate(rows):
        match = next(((k, by_key[k][v]) for k, v in enumerate(keys) if v is not None and v in by_key[k]), None)
        out.append(match or (None, n))
        if match is None:
            for k, v in enumerate(keys):
                by_key[k][v] = n
    return out


CHAIN = [(f"i{k // 2}", f"s{(k + 1) // 2}") for k in range(60)]  # each row shares a key with the next


@pytest.mark.parametrize("task_rows", [0, 5, 10 ** 6])
def test_rows_with_two_keys_match_a_loop(spark, task_rows):
    some = random.Random(3)
    rows = [(some.choice([None, *"abcdefgh"]), some.choice([None, *range(9)])) for _ in range(60)]
    for keys in (rows, CHAIN[:16] if task_rows == 0 else CHAIN):
        table = spark.createDataFrame([(n, a, None if b is None else str(b)) for n, (a, b) in enumerate(keys)], "at long, a string, b string")
        got = sorted(surviving_rows(table.where("a IS NOT NULL OR b IS NOT NULL"), ["a", "b"], Stage(spark), task_rows).collect())
        want = [(n, None if k is None else "ab"[k], kept) for n, (k, kept) in enumerate(_one_by_one(keys)) if keys[n] != (None, None)]
        assert [(r.at, r.matched_by, r.kept.at) for r in got] == want


def test_children_of_skipped_rows_join_the_stored_one(spark, tmp_path):
    line = lambda i, s, tag: f"<Line id='{i}' sku='{s}'><Tag>{tag}</Tag></Line>"
    first = _docs(spark, [f"<Order>{line('a', 1, 'x')}{line('a', 2, 'y')}</Order>", f"<Order>{line('b', 1, 'z')}{line('b', 2, 'x')}</Order>"])
    store = TableStore(spark, f"{tmp_path}/tables", GOODS)
    store.append("1", load_docs(first, GOODS, stored=store).tables())
    tags = store.read("OrderLineTag").join(store.read("OrderLine"), "OrderLineId")
    assert sorted((r.Id, r.Sku, r.Tag) for r in tags.collect()) == [("a", "1", "x"), ("a", "1", "y"), ("a", "1", "z"), ("b", "2", "x")]
    later = _docs(spark, [f"<Order>{line('c', 2, 'new')}{line('c', 3, 'new')}</Order>"])
    store.append("2", load_docs(later, GOODS, stored=store).tables())
    assert sorted((r.Id, r.Sku) for r in store.read("OrderLine").collect()) == [("a", "1"), ("b", "2"), ("c", "3")]
    assert store.read("OrderLineTag").count() == 6


def test_constraints_hold_within_their_element(spark):
    page, note = lambda n: f"<Page No='{n}'/>", lambda n: f"<Note><On>{n}</On></Note>"
    texts = [
        f"<Shelf><Book Title='a'>{page(1)}{page(2)}{note(' 2 ')}</Book><Book Title='b'>{page(1)}</Book></Shelf>",
        f"<Shelf><Book Title='a'>{page(1)}{page('01')}{page(1)}<Page/>{note(3)}{note('')}</Book><Book Title='a'>{page(3)}</Book><Book/></Shelf>",
        "<Shelf><Book></Shelf>"]
    assert [t.unique_keys for t in SHELF.tables.values()] == [[]] * 4
    checked = prepare(_docs(spark, texts), SHELF)
    got = {(r.doc_id, r.constraint_name): r.violations for r in identity_violations(checked, SHELF).collect()}
    assert got == {(1, "PageKey"): 2, (1, "NotePage"): 1, (1, "Titles"): 1}
    rows = load_docs(_docs(spark, texts[:1]), SHELF).rows_added().collect()
    assert {r.table_name: r.rows_added for r in rows} == {"Shelf": 1, "ShelfBook": 2, "ShelfBookPage": 3, "ShelfBookNote": 1}


def test_an_envelope_holds_several_documents(spark):
    order = "<Order><Line id='{0}' sku='s{0}'><Tag>t</Tag></Line></Order>"
    texts = [f"<Envelope><Part>{order.format('a')}</Part>{order.format('b')}</Envelope>", f"<Envelope>{order.format('a')}</Envelope>", "<Envelope><X/></Envelope>"]
    res = load_docs(_docs(spark, texts), GOODS, stage=Stage(spark))
    assert {(r.doc_id, r.table_name): r.rows_added for r in res.rows_added().collect()} == {
        (0, "Order"): 2, (0, "OrderLine"): 2, (0, "OrderLineTag"): 2, (1, "Order"): 1}
    skipped = audit_counts(res).where("event = 'skip-no-table'").collect()
    assert {r.doc_id: r.events for r in skipped} == {0: 2, 1: 1}
    assert [r.status for r in res.outcomes().orderBy("doc_id").collect()] == ["imported", "imported", "error"]


def test_times_keep_their_fraction_and_become_utc(spark):
    layout = build_layout([(XSD.format(root="Log", rules="", more="", body="""
      <xs:element name="Read" maxOccurs="unbounded"><xs:complexType><xs:attribute name="At" type="xs:dateTime"/></xs:complexType></xs:element>"""), None)])
    times = ["2026-01-02T03:04:05.100", "2026-01-02T03:04:05.900", "2026-01-02T03:04:05+02:00", "2026-01-02T01:04:05Z", "2026-01-01T20:34:05-04:30"]
    text = "<Log>" + "".join(f"<Read At='{t}'/>" for t in times) + "</Log>"
    res = load_docs(_docs(spark, [text]), layout)
    stored = [r[0] for r in res.new["LogRead"].select(F.col("At").cast("string")).collect()]
    assert sorted(stored) == ["2026-01-02 01:04:05", "2026-01-02 03:04:05.1", "2026-01-02 03:04:05.9"]
    assert [r.status for r in load_docs(_docs(spark, ["<Log><Read At='2026-02-30T00:00:00'/></Log>"]), layout).outcomes().collect()] == ["error"]


def test_files_are_read_in_their_encoding_and_moved_once(spark, tmp_path):
    text = "<Order><Line id='æ' sku='ø'><Tag>å €</Tag></Line></Order>"
    latin = '<?xml version="1.0" encoding="ISO-8859-1"?>' + text.replace(" €", "")
    files = {"A/1.xml": text.encode(), "A/2.XML": text.encode("utf-16"), "B/3.xml": latin.encode("latin-1"), "B/4.xml": text.encode("latin-1", "ignore"),
             "B/5.xml.part": b"", "B/archive/6.xml": text.encode(), "7.xml": text.encode()}
    for name, data in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(data)
    read = {r.path: r.xml for r in read_folder(spark, f"{tmp_path}/in").collect()}
    assert read == {"A/1.xml": text, "A/2.XML": text, "B/3.xml": latin, "B/4.xml": None}
    assert document_text("﻿<a/>".encode()) == "<a/>" and document_text(b"<?xml version='1.0' encoding='none-such'?><a/>") is None
    moves = [(f"{tmp_path}/in/{name}", f"{tmp_path}/done/{name}") for name in read]
    move_files(spark, moves[:2])
    move_files(spark, moves)  # as after a failure in between
    assert all((tmp_path / "done" / name).read_bytes() == files[name] and not (tmp_path / "in" / name).exists() for name in read)
    with pytest.raises(OSError):
        move_files(spark, [(f"{tmp_path}/nowhere", f"{tmp_path}/done/x")])


def test_compaction_keeps_rows_readers_and_replays(spark, tmp_path):
    order = "<Order><Line id='{0}' sku='s{0}'><Tag>t</Tag></Line></Order>"
    store = TableStore(spark, f"{tmp_path}/tables", GOODS)
    store.compact()  # nothing stored yet
    batches = {str(k): _docs(spark, [order.format(f"{k}-{n}") for n in range(3)]) for k in range(4)}
    for name, docs in batches.items():
        store.append(name, load_docs(docs, GOODS, stored=store).tables())
    rows = lambda: {t: sorted(map(tuple, store.read(t).collect())) for t in GOODS.tables}
    before, reader = rows(), store.read("OrderLine")
    store.compact()
    files = {t: store.files(t) for t in GOODS.tables}
    assert rows() == before and reader.count() == 12 and all(len(f) == 1 for f in files.values())
    store.compact()
    assert {t: store.files(t) for t in GOODS.tables} == files
    again = load_docs(batches["3"], GOODS, stored=store)
    assert again.rows_added().isEmpty()
    store.append("3", again.tables())  # the batch is replayed after a failure
    assert rows() == before


def test_statistics_add_up_over_batches_and_replays(spark, tmp_path):
    order = "<Order><Line id='{0}' sku='s{0}'><Tag>t</Tag></Line></Order>"
    store, out = TableStore(spark, f"{tmp_path}/tables", GOODS), f"{tmp_path}/out"
    batches = {"1": [order.format("a"), "<cut"], "10": [order.format("b"), order.format("c")]}
    for name in ("1", "10", "10"):
        docs = _docs(spark, batches[name])
        import_batch(load_docs(docs, GOODS, stored=TableStore(spark, f"{tmp_path}/none", GOODS)), store, name, out)
    r = spark.read.parquet(f"{out}/stats").first()
    assert (r.total_files, r.success_files, r.failed_files, r.total_rows) == (4, 3, 1, 9)
    assert r.per_table == {"Order": 3, "OrderLine": 3, "OrderLineTag": 3}
