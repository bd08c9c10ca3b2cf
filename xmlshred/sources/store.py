"""Stored tables: one Parquet folder per table, appended batch by batch.

Parquet has no multi-table transaction, so a batch becomes visible through a
commit record written after all of its tables.  Each attempt to write a batch
has a folder of its own, ``<root>/<table>/attempt=<id>/``, parents before
children; then a record in ``<root>/_commits/`` names the batch and its
attempt.  Readers see the last committed attempt of each batch, so a batch
shows in all tables or in none and a replayed batch never counts twice.
Nothing is overwritten: a reader opened before a replay still finds its files.

Many small batches leave many small files.  ``compact`` writes the rows of all
batches anew, in few files sorted by key, and names the attempts that they
replace in its own commit record.

Each attempt also keeps an index of the keys that later loads look up.  It is
divided into buckets by the first digits of the key, the more the larger the
attempt, so a load opens only the buckets that its own keys fall into.

A store may be opened with a newer layout.  Stored rows keep their keys and
values; columns that they lack are null, and tables that they lack are empty.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlshred.layout import Layout, Table
from xmlshred.operators.shred import looked_up_by

COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id string, attempt string, committed_at timestamp_ntz, replaced array<string>, layout string"
KEYS = "_keys"
KEYS_SCHEMA = "table_name string, row_key string, attempt string, bucket string"
BUCKET_KEYS = 1 << 16  # of a bucket of the key index, at most until it has all its digits
BUCKET_DIGITS = 3
DELIVERIES = "_deliveries"
DELIVERIES_SCHEMA = "doc_id long, row_key string, attempt string"
CODEC = "zstd"  # keys are hex digits, which need half the room when coded by frequency
WRITERS = 2  # tables at a time: one fills the cores that the other leaves idle, and few rows are shuffled at once
FILE_BYTES = 128 << 20  # of a compacted table's files, about


def model_schema(t: Table) -> T.StructType:
    fields = [T.StructField(t.key, T.StringType(), False)]
    if t.parent:
        fields.append(T.StructField(t.parent_key, T.StringType(), False))
    fields += [T.StructField(c.name, c.spark_type, True) for c in t.columns]
    return T.StructType(fields)


def _bucket(key: str, digits: int) -> F.Column:
    return F.concat(F.lit("k"), F.substring(key, 1, digits))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        columns = {t.name: model_schema(t).jsonValue() for t in layout.tables.values()}
        self.version = sha256(json.dumps(columns, sort_keys=True).encode()).hexdigest()

    def _attempts(self, exclude_batch: str | None) -> DataFrame | None:
        """The last committed attempt of each batch; None before any commit."""
        path = f"{self.root}/{COMMITS}"
        if not _exists(self.spark, path):
            return None
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        replaced = commits.select(F.explode("replaced").alias("attempt"))
        if exclude_batch is not None:
            commits = commits.where(F.col("batch_id") != exclude_batch)
        last = commits.groupBy("batch_id").agg(F.max(F.struct("committed_at", "attempt", "layout")).alias("last"))
        return last.select("batch_id", "last.attempt", "last.layout").join(replaced, "attempt", "left_anti")

    def has_batches(self, exclude_batch: str | None = None) -> bool:
        return bool(self.batches(exclude_batch))

    def batches(self, exclude_batch: str | None = None) -> dict[str, str]:
        """The attempt that holds the rows of each stored batch.

        Readers name their attempts in the plan.  So Spark opens no other folders,
        and never takes two readers, opened before and after a load, for the same."""
        attempts = self._attempts(exclude_batch)
        return {r.batch_id: r.attempt for r in attempts.collect()} if attempts is not None else {}

    def of_one_layout(self, exclude_batch: str | None = None) -> bool:
        """Whether all rows were stored with the layout that this store has now."""
        attempts = self._attempts(exclude_batch)
        return attempts is None or attempts.where(~F.col("layout").eqNullSafe(self.version)).isEmpty()

    def read(self, table: str, exclude_batch: str | None = None, with_batch: bool = False,
             attempts: list[str] | None = None) -> DataFrame:
        """The rows of ``table``; of some ``attempts`` only, if they are given."""
        t = self.layout.table(table)
        schema = model_schema(t)
        path = f"{self.root}/{t.name}"
        batches = self.batches(exclude_batch)
        if not batches or not _exists(self.spark, path):
            df = self.spark.createDataFrame([], schema)
            return df.withColumn("batch_id", F.lit(None).cast("string")) if with_batch else df
        stored = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
        df = self.spark.read.schema(stored).parquet(path).where(F.col("attempt").isin(attempts or list(batches.values())))
        if not with_batch:
            return df.select(*schema.names)
        return df.join(self._names(batches), "attempt").select(*schema.names, "batch_id")

    def _names(self, batches: dict[str, str]) -> DataFrame:
        return self.spark.createDataFrame(list(batches.items()), "batch_id string, attempt string")

    def keys(self, table: str, exclude_batch: str | None = None) -> DataFrame:
        t = self.layout.table(table)
        return self.read(table, exclude_batch).select(t.key)

    def indexed_keys(self, wanted: DataFrame, exclude_batch: str | None = None) -> DataFrame:
        """``table_name`` and ``row_key`` of stored rows, from the buckets of the
        index that the column ``row_key`` of ``wanted`` falls into.  Their names are
        all that the Spark driver sees: some thousands at most."""
        names = F.array(*[_bucket("row_key", n) for n in range(BUCKET_DIGITS + 1)])
        buckets = [r.b for r in wanted.select(F.explode(names).alias("b")).distinct().collect()]
        keys = self.spark.read.schema(KEYS_SCHEMA).parquet(f"{self.root}/{KEYS}")
        return keys.where(F.col("attempt").isin(list(self.batches(exclude_batch).values())) & F.col("bucket").isin(buckets)).select("table_name", "row_key")

    def _index(self, attempt: str, tables: list[Table]) -> None:
        """Write the keys of an attempt that later loads look up."""
        names = set(looked_up_by(self.layout).values())
        parts = [self.spark.read.schema(f"`{t.key}` string").parquet(f"{self.root}/{t.name}/attempt={attempt}")
                 .select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key")) for t in tables if t.name in names]
        if not parts:
            return
        keys, digits = reduce(DataFrame.union, parts), 0
        n = keys.count()
        while digits < BUCKET_DIGITS and n > BUCKET_KEYS * 16 ** digits:
            digits += 1
        keys.withColumn("bucket", _bucket("row_key", digits)).repartition("bucket").sortWithinPartitions("bucket", "row_key") \
            .write.partitionBy("bucket").parquet(f"{self.root}/{KEYS}/attempt={attempt}", compression=CODEC)

    def deliveries(self) -> DataFrame | None:
        """Which document delivered which root row: ``doc_id``, ``row_key``, and the
        ``batch_id`` that recorded it.  None if a batch did not record any."""
        batches = self.batches()
        paths = [f"{self.root}/{DELIVERIES}/attempt={a}" for a in batches.values()]
        if not paths or not all(_exists(self.spark, p) for p in paths):
            return None
        recorded = self.spark.read.schema(DELIVERIES_SCHEMA).parquet(f"{self.root}/{DELIVERIES}")
        return recorded.join(self._names(batches), "attempt").select("doc_id", "row_key", "batch_id")

    def files(self, table: str) -> list[tuple[str, int]]:
        """Path and size of each data file that holds rows of ``table``."""
        context, t = self.spark.sparkContext, self.layout.table(table)
        found = []
        for attempt in self.batches().values():
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{t.name}/attempt={attempt}/part-*")
            found += path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path) or []
        return [(f.getPath().toString(), f.getLen()) for f in found]

    def compact(self) -> None:
        """Hold all rows in few files.  They show in one commit; until then, and
        for readers opened before it, the old files stay.  A store that is one
        attempt already is left as it is."""
        old = list(self.batches().values())
        if len(old) < 2:
            return

        def few_files(t: Table) -> DataFrame:
            size = sum(n for _, n in self.files(t.name))
            return self.read(t.name).repartitionByRange(size // FILE_BYTES + 1, t.key).sortWithinPartitions(t.key)

        self.append(f"compacted-{uuid.uuid4().hex}", {name: few_files(t) for name, t in self.layout.tables.items()}, old,
                    self.deliveries())

    def _levels(self) -> list[list[Table]]:
        depth: dict[str, int] = {}
        levels: list[list[Table]] = []
        for t in self.layout.tables.values():
            d = 0 if t.parent is None else depth[t.parent] + 1
            depth[t.name] = d
            while len(levels) <= d:
                levels.append([])
            levels[d].append(t)
        return levels

    def append(self, batch_id: str, tables: dict[str, DataFrame], replaced: list[str] | None = None,
               deliveries: DataFrame | None = None) -> None:
        """Write one batch: every table, parents before children (the tables
        of one depth are written by some concurrent Spark jobs), then the commit.
        The attempts that it has ``replaced`` no longer count.  ``deliveries``
        (``doc_id``, ``row_key``) say which document delivered which root row."""
        attempt, version = uuid.uuid4().hex, self.version
        if replaced:
            others = self._attempts(None).where(F.col("attempt").isin(replaced) & ~F.col("layout").eqNullSafe(version))
            version = version if others.isEmpty() else None

        def write(t: Table) -> None:
            schema = model_schema(t)
            df = tables[t.name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            df.write.parquet(f"{self.root}/{t.name}/attempt={attempt}", compression=CODEC)

        for level in self._levels():
            todo = [t for t in level if t.name in tables]
            if len(todo) == 1:
                write(todo[0])
            elif todo:
                with ThreadPoolExecutor(max_workers=WRITERS) as pool:
                    list(pool.map(write, todo))
        self._index(attempt, [t for t in self.layout.tables.values() if t.name in tables])
        if deliveries is not None:
            deliveries.select("doc_id", "row_key").write.parquet(f"{self.root}/{DELIVERIES}/attempt={attempt}")
        commit = self.spark.createDataFrame(
            [(batch_id, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), replaced, version)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")


class VersionedTable:
    """A small table that jobs replace as a whole, such as the file ledger.

    Each write makes a new version below ``folder``; readers take the last one
    that was finished, and an open reader keeps the files it has."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self) -> DataFrame | None:
        """The last finished version; None before the first."""
        spark = self.spark.sparkContext
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*/_SUCCESS")
        found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
        versions = [f.getPath().getParent().toString() for f in found]
        return self.spark.read.parquet(max(versions)) if versions else None

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/version={time.time_ns():020d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
