"""Documents read in pieces, against the same ones read whole.  The documents
are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from xmlshred.layout import build_layout
from xmlshred.operators.audit import audit_counts
from xmlshred.operators.typing import LoadOptions
from xmlshred.plans.load import load, load_docs, prepare_large
from xmlshred.plans.requisition_jobs import import_folder
from xmlshred.session import Stage
from xmlshred.sources.store import TableStore

LOG = build_layout([("""<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="Log"><xs:complexType><xs:sequence>
  <xs:element name="Owner" type="xs:string" minOccurs="0"/>
  <xs:element name="Entry" minOccurs="0" maxOccurs="unbounded"><xs:complexType><xs:sequence><xs:element name="Size" type="xs:int"/>
    <xs:element name="Tag" type="xs:string" minOccurs="0" maxOccurs="unbounded"/></xs:sequence></xs:complexType></xs:element>
  <xs:element name="Remark" type="xs:string" minOccurs="0" maxOccurs="unbounded"/></xs:sequence>
  <xs:attribute name="No" type="xs:int"/></xs:complexType></xs:element></xs:schema>""", None)])
ENTRIES = "".join(f"<Entry>\n<Size>{k % 50}</Size><Tag>t{k % 7}</Tag>\r\n<Tag>ø</Tag></Entry>\n" for k in range(200))
FILES = {
    "plain": f"<?xml version='1.0'?>\n<Log No='1'>{ENTRIES}</Log>",
    "late-owner": f"<Log No='2'><Owner>first</Owner>{ENTRIES}<Owner> </Owner><Remark>r</Remark>{ENTRIES}<Owner>last</Owner></Log>\n",
    "wrapped": f"<Log No='3'>{ENTRIES}<Unknown>\n{ENTRIES}</Unknown></Log>",
    "envelope": f"<All>\n<Log No='4'>{ENTRIES}</Log>\n\n<Log No='5'>{ENTRIES}</Log>\n<Log No='6'/></All>",
    "cut": f"<Log No='7'>{ENTRIES}",
    "late-fault": f"<Log No='8'>{ENTRIES}<Entry><Size>big</Size></Entry>\n</Log>",
    "no-entry": "<Log/>",
    "other-root": f"<Other>\n<a>\n<b/></a>{'<a/>' * 500}</Other>",
    "blank": "\n",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in/lab").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / f"in/lab/{name}.xml").write_bytes(text.encode())
    (tmp_path / "in/lab/latin.xml").write_bytes(f"<?xml version='1.0' encoding='iso-8859-1'?>\n<Log No='9'>{ENTRIES}</Log>".encode("latin-1"))
    (tmp_path / "in/lab/notes.txt").write_text("not a document")
    (tmp_path / "in/lab/begun.xml").write_text("")
    return tmp_path


def _values(tables):
    """The rows of each table, without keys."""
    return {name: sorted(map(repr, df.select(*[c.name for c in LOG.table(name).columns]).collect())) for name, df in tables.items()}


def test_pieces_load_like_whole_documents(spark, folder):
    documents, pieces = prepare_large(spark, f"file://{folder}/in", LOG, LoadOptions(), Stage(spark), piece_bytes=300)
    assert pieces.groupBy("doc_id").count().agg(F.max("count")).first()[0] > 20
    large = load(pieces, LOG, documents=documents)
    texts = FILES | {"latin": f"<Log No='9'>{ENTRIES}</Log>"}
    whole = load_docs(spark.createDataFrame([(k, f"lab/{n}.xml", t) for k, (n, t) in enumerate(texts.items())], "doc_id long, path string, xml string"),
                      LOG, stage=Stage(spark))
    status = lambda res: {r.path: r.status for r in res.outcomes().collect()}
    assert status(large) == status(whole)
    assert sorted(n for n, s in status(large).items() if s == "error") == [f"lab/{n}.xml" for n in ("blank", "cut", "late-fault", "other-root")]
    assert _values(large.tables()) == _values(whole.tables())

    def audit(res):
        paths = res.outcomes().select("doc_id", "path")
        return sorted(map(tuple, audit_counts(res).join(paths, "doc_id").select("path", "event", F.coalesce("table_name", F.lit("")), "events").collect()))
    assert audit(large) == audit(whole)


def test_a_second_import_of_large_files_adds_nothing(spark, folder):
    store = TableStore(spark, f"{folder}/tables", LOG)
    moved = import_folder(spark, f"{folder}/in", f"{folder}/done", f"{folder}/failed", LOG, store, f"{folder}/out", large=True).collect()
    assert {r.path for r in moved if r.area == "error"} == {f"lab/{p.name}" for p in (folder / "failed/lab").glob("*.xml")}
    before = store.read("LogEntry").count()
    assert before > 0
    again = import_folder(spark, f"{folder}/done", f"{folder}/twice", f"{folder}/failed", LOG, store, f"{folder}/out", large=True).collect()
    assert {r.total_rows for r in again} == {0} and store.read("LogEntry").count() == before
