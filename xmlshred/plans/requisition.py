"""The pathology requisition preset and its loads.

The requisition schema has nine tables (DSET, its requisitions DSETREKV, lab
production counts, specimens DSETREKVMATE and their diagnosis codes,
macroscopy, microscopy and conclusion texts).  Its six ``*DATO`` leaves are
free-form day-month-year strings; the views parse them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlshred.layout import Layout, build_layout
from xmlshred.operators.typing import LoadOptions
from xmlshred.plans.load import LoadResult, load, prepare
from xmlshred.session import Stage
from xmlshred.sources.files import inbound_documents
from xmlshred.sources.store import TableStore

# The requisition's date leaves, in schema order.
DATE_COLUMNS = ("REKVDATO", "MODTDATO", "FORLSDATO", "SVARDATO", "SUPPLDATO", "SENEDATO")
REQUISITION_TABLE = "DSETREKV"
ROOT_TABLE = "DSET"


def schema_layout(spark: SparkSession, schemas_path: str, names: list[str]) -> Layout:
    """Layout of the named schemas of a schema table (a handful of rows of
    schema text, read on the driver)."""
    rows = (spark.read.parquet(schemas_path).where(F.col("name").isin(names))
            .select("name", "xsd", "target_namespace").collect())
    by_name = {r.name: r for r in rows}
    missing = [n for n in names if n not in by_name]
    if missing:
        raise KeyError(f"schemas not found: {missing}")
    return build_layout([(by_name[n].xsd, by_name[n].target_namespace) for n in names])


def requisition_layout(spark: SparkSession, data_dir: str) -> Layout:
    return schema_layout(spark, f"{data_dir}/xsd_schemas.parquet", ["requisition"])


def xml_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/xml_docs.parquet")


def scanned_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a folder scan lists: .xml names directly in a site folder."""
    return inbound_documents(xml_docs(spark, data_dir))


class RequisitionRun:
    """One run over the requisition files of a data folder: parses and checks
    the eligible files once (staged), and plans loads over them.  Other ``docs``
    and another ``layout`` may take the place of the folder's; ``how`` goes to
    ``prepare``."""

    def __init__(self, spark: SparkSession, data_dir: str, opts: LoadOptions = LoadOptions(),
                 docs: DataFrame | None = None, stage: Stage | None = None, layout: Layout | None = None, **how):
        self.spark = spark
        self.data_dir = data_dir
        self.opts = opts
        self.layout = layout or requisition_layout(spark, data_dir)
        self.stage = stage or Stage(spark)
        src = docs if docs is not None else scanned_docs(spark, data_dir)
        self.checked = prepare(src, self.layout, opts, self.stage, **how)

    def load(self, stored: TableStore | None = None, exclude_batch: str | None = None,
             checked: DataFrame | None = None, **how) -> LoadResult:
        return load(checked if checked is not None else self.checked, self.layout, self.opts,
                    stored, exclude_batch, **how)

    def store(self, name: str = "tables") -> TableStore:
        """New, empty stored tables."""
        return TableStore(self.spark, f"{self.stage.path(name)}-{uuid.uuid4().hex}", self.layout)

    def stored_tables(self) -> dict[str, DataFrame]:
        """Import all eligible files into empty stored tables and read them
        back (the tables every view works on)."""
        if "stored" not in self.__dict__:
            st = self.store()
            res = self.load(st, exclude_batch="1")
            st.append("1", res.tables())
            self.stored = {t: st.read(t) for t in self.layout.tables}
            self.import_result = res
        return self.stored
