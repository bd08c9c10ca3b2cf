import pyarrow.parquet as pq
import pytest

from tests import bruteforce
from xmlshred.plans import requisition_jobs as jobs
from xmlshred.plans.requisition import requisition_layout


def _layout_leaves(layout):
    return {t.name: [c.name for c in t.columns if c.kind == "element"] for t in layout.tables.values()}


def _eligible(data_dir):
    df = pq.read_table(f"{data_dir}/xml_docs.parquet").to_pandas()
    ok = df.file_name.str.lower().str.endswith(".xml") & (df.path.str.split("/").str[-2] == df.site)
    return df[ok]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_import_matches_row_by_row_load(spark, which, request):
    data_dir = request.getfixturevalue(which)
    layout = requisition_layout(spark, data_dir)
    docs = _eligible(data_dir)
    expected = bruteforce.load(list(zip(docs.doc_id, docs.path, docs.xml)), _layout_leaves(layout))
    got = {(r.doc_id, r.table_name): r.rows_added for r in jobs.requisition_import(spark, data_dir).collect()}
    assert got == expected


def test_reload_adds_nothing(spark, sf_small):
    rows = jobs.requisition_reload(spark, sf_small).collect()
    assert len(rows) == 9
    assert all(r.rows_first == r.rows_after_reload for r in rows)
    assert sum(r.rows_first for r in rows) > 0


def test_stored_tables_have_no_orphans(spark, sf_small):
    rows = jobs.check_foreign_key(spark, sf_small).collect()
    assert len(rows) == 8 and all(r.orphan_rows == 0 for r in rows)


def test_audit_agrees_with_tables(spark, sf_small):
    assert all(r.matches for r in jobs.load_reconciliation(spark, sf_small).collect())


def test_audit_events_cover_every_element(spark, sf_small):
    audit = jobs.row_audit(spark, sf_small).toPandas()
    shred = jobs.shred_tables(spark, sf_small).toPandas()
    passing = {r.doc_id for r in jobs.file_quarantine(spark, sf_small).collect() if r.status == "imported"}
    a = audit[audit.event != "skip-no-table"].groupby(["doc_id", "table_name"]).events.sum()
    s = shred[shred.doc_id.isin(passing)].set_index(["doc_id", "table_name"]).element_rows
    assert a.sort_index().to_dict() == s.sort_index().to_dict()


def test_dates_views_agree(spark, sf_small):
    issues = jobs.date_issues(spark, sf_small).count()
    assert jobs.date_issue_count(spark, sf_small).first().issues == issues
    verify = {r.name: r.rows for r in jobs.deploy_verify(spark, sf_small).collect()}
    assert verify[jobs.DATE_ISSUES_VIEW] == issues


def test_code_view_has_one_row_per_stored_code(spark, sf_small):
    counts = {r.T: r.C for r in jobs.table_row_counts(spark, sf_small).collect()}
    assert jobs.code_view(spark, sf_small).count() == counts["DSETREKVMATEDIAG"]
    masked = jobs.masked_code_export(spark, sf_small).collect()
    raw = {r.CPRNR for r in jobs.code_view(spark, sf_small).collect() if r.CPRNR and len(r.CPRNR) > 2}
    assert not raw & {r.CPRNR for r in masked}


def test_nillable_reading_lists_fewer_rows(spark, sf_small):
    plain = jobs.date_issues(spark, sf_small).count()
    nil = jobs.date_issues_respect_nillable(spark, sf_small).count()
    assert nil <= plain
