"""Assignment of rows to shards by jump consistent hashing.

A key starts in shard 0 and jumps to higher and higher shards; each jump is
drawn from a hash of the key and the shard it leaves.  The last shard below
the number of shards is the key's place.  There is no ring or table to keep,
and appending a shard moves only the keys whose next jump lands on it: a
share of one in the new number of shards.  Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps grow with the logarithm of the number of shards: about 14 for a million.
# The law of moving holds for any bound, as it ends the same jumps at any size.
MOST_JUMPS = 64
STRIPES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key`` (null is a key of its own)."""

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        return F.least((at + 1) / draw, F.lit(float(shards))).cast("int")

    steps = F.sequence(F.lit(1), F.lit(min(max(shards - 1, 1), MOST_JUMPS)))
    return F.aggregate(steps, F.lit(0), lambda at, _: F.when(jump(at) < shards, jump(at)).otherwise(at))


def place_rows(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within the shard, without gaps) and
    ``grown_shard`` (the shard if there were one more) for each row of ``docs``.

    Slots follow stripes of each shard: rows are numbered within a stripe, and
    only the sizes of the stripes are summed up, so no task sees a whole shard.
    Null text has no bytes; rows that share a key share a shard and get slots
    of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(f"`{key}`").alias("_key"), F.col("text")).select(
        "_key", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("_key"), shards).alias("shard"), jump_shard(F.col("_key"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("_key", F.lit("stripe")), F.lit(STRIPES)).alias("stripe"))
    counted = rows.groupBy(F.col("shard").alias("s"), F.col("stripe").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    before = counted.select("s", "t", F.coalesce(F.sum("n").over(
        Window.partitionBy("s").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "stripe").orderBy("_key", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(
        before, (F.col("shard") == F.col("s")) & (F.col("stripe") == F.col("t"))).select(
        F.col("_key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` to a new ``folder`` with a sub-folder ``shard=N`` for each
    shard.  Rows go straight from where they were read; nothing is shuffled."""
    docs.withColumn("shard", jump_shard(F.col(f"`{key}`"), shards)).write.option(
        "maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder)
