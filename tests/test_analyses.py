"""Analyses of the requisitions and the order checks against plain Python."""

import datetime as dt
import statistics

import pyarrow.parquet as pq
import pytest
from tests.test_requisition_load import _eligible, _layout_leaves
from xmlshred.plans import order_jobs
from xmlshred.plans.requisition import requisition_layout


@pytest.fixture(scope="module")
def leaves(spark, odd_dir):
    return _layout_leaves(requisition_layout(spark, odd_dir))


@pytest.fixture(scope="module")
def docs(odd_dir):
    return _eligible(odd_dir)


def _day(text):
    """A date of eight digits, perhaps with separators, day first."""
    digits = "".join(text.split(text[2])) if len(text) == 10 and text[2] in "-/. " else text
    try:
        return dt.datetime.strptime(digits, "%d%m%Y").date() if len(digits) == 8 and digits.isdigit() else None
    except ValueError:
        return None


# Orders made up for the test: dates that are right, blank, absent and impossible.
PLACED = {1: "<Placed>2026-02-28</Placed>", 2: "<Placed> </Placed>", 3: "", 4: "<Placed>2026-02-30</Placed>",
          5: "<Placed>2026-01-01</Placed><Placed> 01-02-2026</Placed>"}


def test_orders_with_an_impossible_date(spark, odd_dir, tmp_path):
    rows = [(k, f"/in/{k}.xml", f'<Order xmlns="urn:x:sales" orderNo="N{k}"><Customer>c</Customer>{p}</Order>') for k, p in PLACED.items()]
    spark.createDataFrame(rows, "doc_id long, path string, xml string").write.parquet(f"{tmp_path}/order_docs.parquet")
    pq.write_table(pq.read_table(f"{odd_dir}/xsd_schemas.parquet"), f"{tmp_path}/xsd_schemas.parquet")
    assert sorted(map(tuple, order_jobs.order_date_issues(spark, str(tmp_path)).collect())) == [
        (4, "N4", "2026-02-30"), (5, "N5", " 01-02-2026")]
