"""Specimen reports and the remote service against plain Python."""

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import bruteforce
from tests.test_requisition_load import _eligible, _layout_leaves
from xmlshred.plans import ledger_jobs
from xmlshred.plans import requisition_jobs as jobs
from xmlshred.plans.requisition import requisition_layout


def test_reports_hold_the_lines_of_each_specimen(spark, odd_dir):
    docs = _eligible(odd_dir)
    found, specimens = defaultdict(list), []
    parts = {"DSETREKVMATEDIAG": "SNOMEDKODE", "DSETREKVMATEMAKR": "FRITEKST", "DSETREKVMATEMIKR": "FRITEKST", "DSETREKVMATEKONK": "FRITEKST"}
    for _, table, own, above, _ in bruteforce.stored(list(zip(docs.doc_id, docs.path, docs.xml)), _layout_leaves(requisition_layout(spark, odd_dir))):
        if table == "DSETREKVMATE":
            specimens.append(own)
        if table in parts:
            number = own["SEKVENSNR"].strip()
            place = (0, int(number)) if re.fullmatch("[+-]?[0-9]+", number) else (1, 0)
            found[tuple(above.values()), table].append((place, own[parts[table]]))
    got = jobs.specimen_reports(spark, odd_dir).collect()
    assert sorted((r.Rekvnr or "", r.MATNR, r.MATTYPE) for r in got) == sorted((s["Rekvnr"] or "", s["MATNR"], s["MATTYPE"]) for s in specimens)
    # Specimens can be told apart here by their texts alone, so whole reports are compared as a bag of lines in order.
    lines = Counter(x for r in got for t in (r.macroscopy, r.microscopy, r.conclusion) if t is not None for x in t.split("\n"))
    assert lines == Counter(x for (_, t), own in found.items() if t != "DSETREKVMATEDIAG" for _, text in own for x in text.split("\n"))
    assert sum(len(r.codes) for r in got) == sum(len(own) for (_, t), own in found.items() if t == "DSETREKVMATEDIAG")
    alone = Counter((s["Rekvnr"], s["MATNR"], s["MATTYPE"]) for s in specimens)
    by_name = {(r.Rekvnr, r.MATNR, r.MATTYPE): r for r in got}
    for s in specimens:
        name = s["Rekvnr"], s["MATNR"], s["MATTYPE"]
        if alone[name] == 1 and sum(tuple(x.values()) == tuple(s.values()) for x in specimens) == 1:
            assert by_name[name].codes == [text for _, text in sorted(found[tuple(s.values()), "DSETREKVMATEDIAG"])]


@pytest.mark.parametrize("which", ["odd_dir"])
def test_each_copy_adds_what_it_would_at_its_time(spark, which, request, tmp_path):
    data_dir = request.getfixturevalue(which)
    copies = sorted((r.poll_id, r.source_path) for r in ledger_jobs.poll_replay(spark, data_dir).collect())
    content = {}
    for r in pd.read_parquet(f"{data_dir}/xml_docs.parquet").assign(low=lambda d: d.path.str.lower()).sort_values("low").itertuples():
        content.setdefault(r.file_name.lower(), r.xml)
    leaves = _layout_leaves(requisition_layout(spark, data_dir))
    files = [(k, f"{k:09}", content.get(path.rsplit("/", 1)[-1], "")) for k, (_, path) in enumerate(copies)]
    passing, added = {doc_id for doc_id, *_ in bruteforce.passing(files, leaves)}, Counter()
    for (doc_id, _), n in bruteforce.load(files, leaves).items():
        added[doc_id] += n
    want = {(path, poll): ("file-success", added[k]) if k in passing else ("file-failure", None) for k, (poll, path) in enumerate(copies)}
    got = {(r.source_path, r.poll_id): (r.type, r.total_rows) for r in ledger_jobs.remote_import(spark, data_dir, out_dir=f"{tmp_path}/out").collect()}
    assert got == want != {}
    events = Counter(r.type for r in spark.read.json(f"{tmp_path}/out/events").collect())
    assert events == Counter(t for t, _ in want.values()) + Counter({"remote-copy": len(want)})
