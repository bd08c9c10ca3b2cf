from xmlshred.plans import requisition_jobs as jobs


def test_file_summary_and_events_agree_with_rows_added(spark, sf_small):
    added = {}
    for r in jobs.requisition_import(spark, sf_small).collect():
        added.setdefault(r.doc_id, {})[r.table_name] = r.rows_added
    summary = {r.doc_id: r for r in jobs.file_summary(spark, sf_small).collect()}
    for doc_id, s in summary.items():
        per = added.get(doc_id, {})
        assert s.total == sum(per.values())
        want = "; ".join(f"{t}={n}" for t, n in sorted(per.items(), key=lambda kv: kv[0].lower()))
        assert s.by_table == want
    events = {r.doc_id: r for r in jobs.ingest_events(spark, sf_small).collect()}
    for doc_id, e in events.items():
        if e.type == "file-success":
            assert dict(e.by_table) == added.get(doc_id, {})
        else:
            assert e.total_rows is None and e.by_table is None


def test_previews_mask_and_cut(spark, sf_small):
    rows = jobs.preview_values(spark, sf_small).collect()
    assert rows
    for r in rows:
        for part in r.preview.split("; "):
            name, _, value = part.partition("=")
            if value.startswith("'") and value.endswith("'"):
                inner = value[1:-1].replace("''", "'")
                assert len(inner) <= 65
                if len(inner) == 65:
                    assert inner.endswith("…")
