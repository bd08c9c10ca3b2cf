import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from xmlshred.plans import ledger_jobs, order_jobs


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stats_match_pandas(spark, which, request):
    data_dir = request.getfixturevalue(which)
    log = pd.read_parquet(f"{data_dir}/ingest_log.parquet")
    got = ledger_jobs.ingest_stats(spark, data_dir).first().asDict()
    succ, fail, copy = (log[log.type == t] for t in ("file-success", "file-failure", "remote-copy"))
    assert got["success_files"] == len(succ) and got["failed_files"] == len(fail)
    assert got["total_files"] == len(succ) + len(fail)
    assert got["remote_copies"] == len(copy)
    assert got["total_rows"] == int(succ.total_rows.fillna(0).sum())
    per, first = {}, {}
    for r in succ.sort_values(["ts", "event_id"]).itertuples():
        for b in (r.by_table if r.by_table is not None else []):
            k = b["table_name"].lower()
            first.setdefault(k, b["table_name"])
            per[k] = per.get(k, 0) + b["rows"]
    assert got["per_table"] == {first[k]: v for k, v in per.items()}
    assert got["last_success_at"] == (succ.ts.max() if len(succ) else None)


def test_event_lines_read_back_as_written(spark, sf_small):
    log = pd.read_parquet(f"{sf_small}/ingest_log.parquet")
    back = ledger_jobs.event_jsonl_sink(spark, sf_small).toPandas()
    assert len(back) == len(log)
    assert sorted(back.type) == sorted(log.type)
    hb = back[back.type == "heartbeat"]
    assert hb[["file", "total_rows", "error", "source", "dest"]].isna().all().all()
    s = back[back.type == "file-success"]
    assert all(isinstance(m, (dict, list)) for m in s.by_table)


def _lines(data_dir):
    """(doc_id, line_pos, element) of every Line of well-formed sales orders."""
    od = pd.read_parquet(f"{data_dir}/order_docs.parquet")
    out = []
    for doc_id, text in zip(od.doc_id, od.xml):
        try:
            root = ET.fromstring(text.lstrip("\ufeff").encode("utf-8"))
        except ET.ParseError:
            continue
        if root.tag != "{urn:x:sales}Order":
            continue
        placed = next((c.text for c in root if c.tag.endswith("}Placed")), None)
        lines = [c for c in root if c.tag.endswith("}Line")]
        for i, line in enumerate(lines, 1):
            out.append((doc_id, i, line, placed))
    return out


def _leaf(line, name):
    vals = [c.text for c in line if c.tag.rsplit("}", 1)[-1] == name and c.text and c.text.strip()]
    return vals[-1] if vals else None


def _int(v):
    return int(v.strip()) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()) else None


def _dec(v):
    if v is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v.strip()):
        return None
    try:
        d = Decimal(v.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= 12 else None


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_typed_cast_matches_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = {(r.doc_id, r.line_pos): (r.Qty, r.Price, r.cast_failed)
           for r in order_jobs.typed_cast(spark, data_dir).collect()}
    want = {}
    for doc_id, pos, line, placed in _lines(data_dir):
        q, p = _leaf(line, "Qty"), _leaf(line, "Price")
        failed = (q is not None and _int(q) is None) or (p is not None and _dec(p) is None)
        pl = placed.strip() if placed and placed.strip() else None
        if pl is not None:
            try:
                ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", pl) and pd.Timestamp(pl).year > 0
            except ValueError:
                ok = False
            failed = failed or not ok
        want[(doc_id, pos)] = (_int(q), _dec(p), bool(failed))
    assert got == want


def test_first_line_wins_matches_python(spark, sf_small):
    passing = {r.doc_id for r in order_jobs.order_quarantine(spark, sf_small).collect() if r.status == "imported"}
    paths = pd.read_parquet(f"{sf_small}/order_docs.parquet").set_index("doc_id").path.str.lower().to_dict()
    seen, want = {}, {}
    for doc_id, pos, line, _ in sorted(_lines(sf_small), key=lambda x: (paths[x[0]], x[0], x[1])):
        if doc_id not in passing:
            continue
        lid = line.get("id", "")
        if lid not in want:
            want[lid] = (doc_id, pos, _leaf(line, "Sku") or "")
        seen[lid] = seen.get(lid, 0) + 1
    got = {r.Id: ((r.doc_id, r.line_pos, r.Sku), r.seen) for r in order_jobs.dedup_unique_key(spark, sf_small).collect()}
    assert got == {k: (v, seen[k]) for k, v in want.items()}
