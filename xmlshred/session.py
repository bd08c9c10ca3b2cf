"""Spark session settings and staging of intermediate results.

A load reads every parsed document several times (once per table, once for
the checks).  Spark does not share work between actions, so a load stages the
parsed documents once: it writes them as Parquet below the session's
``spark.checkpoint.dir`` and reads them back.  That cuts the lineage, and the
staged files live on the shared storage the cluster names, so a lost
executor never forces a re-parse.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a load benefits from; all are plain Spark SQL settings.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # documents can be large: keep Arrow batches to the Python parser small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.nestedSchemaPruning.enabled": "true",
    # wide projections of one struct make constraint inference blow up
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "xmlshred",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """What runs inside has this setting.  The session's own comes back afterwards."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, rows: int = 64) -> AbstractContextManager[None]:
    """What runs inside hands at most ``rows`` rows at a time to Python, for rows
    that hold whole documents."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    return setting(spark, name, str(min(rows, before) if before > 0 else rows))


def short_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """The shuffle files of each action inside go when it ends.  Spark otherwise
    keeps them until its driver collects garbage, which a long load may never
    see.  An iterator over rows still reads them, so it belongs outside."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged data: ``spark.checkpoint.dir`` when the
    session names one.  A local session without one gets a fresh temporary
    folder; a cluster session without one is an error, as executors could not
    read a folder on the driver's disk."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="xmlshred-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


class Stage:
    """Writes intermediate DataFrames once, as Parquet in a folder of its own
    below the checkpoint root, and reads them back."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = f"{root or checkpoint_root(spark)}/xmlshred-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def put(self, df: DataFrame, name: str, partition_by: list[str] | None = None, codec: str | None = None) -> DataFrame:
        """``codec`` compresses the files, by default as the session does."""
        w = df.write.mode("overwrite")
        if codec:
            w = w.option("compression", codec)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        # without rows there are no folders that name the columns
        return (self.spark.read.schema(df.schema) if partition_by else self.spark.read).parquet(self.path(name))

    def cleanup(self) -> None:
        """Remove this stage's own folder (never anything else)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            fs.delete(hpath, True)


def spread(df: DataFrame, by: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``by`` when it has fewer partitions than the
    cluster has cores, so that a handful of large input files still parse in
    parallel.  Large inputs already have enough partitions and are left as
    they are (no shuffle)."""
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, by)


