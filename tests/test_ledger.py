import json

import duckdb
import pandas as pd
import pytest

from xmlshred.plans import ledger_jobs as jobs
from xmlshred.plans import requisition_jobs
from xmlshred.plans.requisition import requisition_layout
from xmlshred.sources.store import TableStore, VersionedTable

TABLES = ["xml_docs", "remote_listings", "file_ledger", "history_lines", "ingest_log"]
CASES = [
    (jobs.ledger_current_state, jobs.LEDGER_CURRENT_STATE_SQL),
    (jobs.ledger_import_history, jobs.LEDGER_IMPORT_HISTORY_SQL),
    (jobs.file_outcome_history, jobs.FILE_OUTCOME_HISTORY_SQL),
    (jobs.stable_files, jobs.STABLE_FILES_SQL),
    (jobs.ledger_pending_files, jobs.LEDGER_PENDING_FILES_SQL),
    (jobs.ledger_seed, jobs.LEDGER_SEED_SQL),
    (requisition_jobs.xml_file_scan, requisition_jobs.XML_FILE_SCAN_SQL),
]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> list:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(str(v) for v in r) for r in df.itertuples(index=False))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).toPandas()
    want = _duck(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert _norm(got) == _norm(want)


def _replay_by_hand(listings: pd.DataFrame, ledger: pd.DataFrame) -> set:
    """Visit the polls one by one, carrying the ledger (plain Python)."""
    state = {}  # lower path -> (length, mtime) of its effective entry
    for lp, g in ledger[ledger.source_path.notna()].groupby(ledger.source_path.str.lower()):
        last = g.sort_values("entry_id").iloc[-1]
        state[lp] = (last.length, last.last_write_utc)
    names = set(ledger[ledger.source_path.isna()].file_name.str.lower())
    rows = listings[listings.file_name.str.lower().str.endswith(".xml")].drop_duplicates(["poll_id", "source_path"])
    prev = {}
    copies = set()
    for r in rows.sort_values("poll_id").itertuples():
        lp = r.source_path.lower()
        reading = (r.length, r.mtime)
        stable = lp in prev and prev[lp] == r.length
        prev[lp] = r.length
        if lp in state:
            current = state[lp] == reading
        elif r.file_name.lower() in names:
            names.discard(r.file_name.lower())
            state[lp] = reading
            current = True
        else:
            current = False
        if not current and stable:
            copies.add((lp, r.poll_id))
            state[lp] = reading
    return copies, state


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_poll_replay_matches_sequential_replay(spark, which, request):
    data_dir = request.getfixturevalue(which)
    listings = pd.read_parquet(f"{data_dir}/remote_listings.parquet")
    ledger = pd.read_parquet(f"{data_dir}/file_ledger.parquet")
    copies, state = _replay_by_hand(listings, ledger)
    got = {(r.source_path, r.poll_id) for r in jobs.poll_replay(spark, data_dir).collect()}
    assert got == copies
    after = jobs.ledger_after_replay(spark, data_dir).where("kind = 'path'").toPandas()
    known = {r.entry_key: (r.length, r.last_write_utc) for r in after.itertuples()}
    assert known.keys() == state.keys()
    differing = {p: (known[p], state[p]) for p in state if not all(a == b or pd.isna(a) and pd.isna(b) for a, b in zip(known[p], state[p]))}
    assert differing == {}
    assert set(after.entry_key[after.status == 0]) >= {path for path, _ in copies}


def test_upsert_replaces_entries_of_copied_paths(spark, sf_small):
    pending = jobs.ledger_pending_files(spark, sf_small).toPandas()
    after = jobs.ledger_upsert(spark, sf_small).toPandas()
    copied = after[after.status == 0]
    for p in pending.source_path.str.lower():
        assert (after.source_path.str.lower() == p).sum() == 1
    assert len(copied) >= len(pending)


def test_mark_status_only_touches_last_entries(spark, sf_small):
    before = pd.read_parquet(f"{sf_small}/file_ledger.parquet").set_index("entry_id").status
    after = jobs.ledger_mark_status(spark, sf_small).toPandas().set_index("entry_id").status
    assert set(after.index) == set(before.index)
    changed = after[after != before.loc[after.index]]
    assert set(changed.unique()) <= {1, 2}


def test_jobs_share_one_ledger_and_store_what_they_load(spark, sf_small, tmp_path):
    ledger_dir, out = f"{tmp_path}/ledger", f"{tmp_path}/out"
    seeded = jobs.ledger_seed(spark, sf_small, ledger_dir).count()
    assert VersionedTable(spark, ledger_dir).read().count() == len(pd.read_parquet(f"{sf_small}/file_ledger.parquet")) + seeded
    assert jobs.ledger_seed(spark, sf_small, ledger_dir).count() == 0
    loaded = jobs.landing_sync(spark, sf_small, ledger_dir, out).toPandas()
    ledger = VersionedTable(spark, ledger_dir).read().toPandas().set_index("source_path")
    assert len(loaded) and (ledger.status[loaded.source_path].values == loaded.status.values).all()
    tables = TableStore(spark, f"{out}/tables", requisition_layout(spark, sf_small))
    assert tables.read("DSET").count() == len(set(_texts(sf_small, loaded[loaded.status == 1].file_name)))
    events = spark.read.json(f"{out}/events").groupBy("type").count().collect()
    assert {r["type"]: r["count"] for r in events}["remote-copy"] == len(loaded)


def _texts(data_dir, names):
    docs = pd.read_parquet(f"{data_dir}/xml_docs.parquet").sort_values("path", key=lambda p: p.str.lower())
    by_name = docs.drop_duplicates("file_name").set_index(docs.drop_duplicates("file_name").file_name.str.lower()).xml
    return by_name[names.str.lower()]


def test_a_ledger_file_of_lines_or_json(spark, tmp_path):
    (tmp_path / "lines").write_text("a.xml\r\n\n B.xml \n")
    lines = jobs.import_ledger_file(spark, f"{tmp_path}/lines").collect()
    assert sorted((r.position, r.file_name, r.status) for r in lines) == [(1, "a.xml", 1), (3, "B.xml", 1)]
    (tmp_path / "json").write_text(
        '[{"SourcePath": "//x/a.xml", "FileName": "a.xml", "Length": 7, "LastWriteTimeUtc": "2026-01-02T03:04:05.1234567Z", "Status": 2},'
        ' {"SourcePath": "", "FileName": "b.xml", "Length": 0, "LastWriteTimeUtc": "0001-01-01T00:00:00", "Status": 1}]')
    first, second = sorted(jobs.import_ledger_file(spark, f"{tmp_path}/json").collect())
    assert (first.source_path, first.length, str(first.last_write_utc), first.status) == ("//x/a.xml", 7, "2026-01-02 03:04:05.123456", 2)
    assert (second.source_path, second.length, second.last_write_utc, second.position) == (None, None, None, 2)


def test_a_ledger_of_many_lines_and_parts(spark, tmp_path):
    """Entries made up for the test, with characters that could be taken for the array's own."""
    names = [f"{k}}},{{ [x].xml" if k % 3 == 0 else f"{k}.xml" for k in range(500)]
    for n_sep, sep in enumerate([",\n", "\n, ", ", "]):
        text = "[" + sep.join(json.dumps({"SourcePath": "//x/" + n, "FileName": n, "Length": k, "Status": 1}) for k, n in enumerate(names)) + "\n]\n"
        folder = tmp_path / f"ledger-{n_sep}"
        folder.mkdir()
        half = text.index("\n", len(text) // 2) + 1 if sep != ", " else len(text)
        (folder / "part-0").write_text(text[:half])
        (folder / "part-1").write_text(text[half:])
        got = sorted((r.position, r.file_name, r.length) for r in jobs.import_ledger_file(spark, str(folder)).collect())
        assert got == [(k + 1, n, k) for k, n in enumerate(names)]
