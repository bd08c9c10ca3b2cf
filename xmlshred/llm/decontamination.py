"""Search for benchmark items inside documents by MinHash containment.

A test item is short and a document may be long, so the two are nowhere near
similar even when the document holds the whole item.  What counts is the share
of the item's word shingles that the document contains.  Items are partitioned
by size, and each partition keeps as many of its smallest shingle hashes (its
MinHash values) as it takes: a document that holds the wanted share of an item
holds at least one of them.  Documents that do are candidates, and the share
is then counted exactly over all shingles.

Everything here is Spark SQL.  Shingles of documents meet only the values of
the items, where they were read as long as the benchmark is small enough for
Spark to broadcast by itself; nothing is forced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Stage
from .text_sql import lower_ascii, window_hashes, words

WIDTH = 5
# With a quarter of an item missing, 32 random shingles are all missing once in 10^19.
MOST_VALUES = 32


def _word_hashes(text: Column) -> Column:
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w))


def _document_shingles(docs: DataFrame) -> DataFrame:
    """A row for each shingle position: the document's columns but ``text``, and
    ``shingle``.  Hashing after the explode keeps it in generated code."""
    kept = [c for c in docs.columns if c != "text"]
    hashed = docs.select(*kept, _word_hashes(F.col("text")).alias("h"))
    starts = F.explode(F.when(F.size("h") >= WIDTH, F.sequence(F.lit(0), F.size("h") - WIDTH))).alias("i")
    each = hashed.select(*kept, "h", starts)
    return each.select(*kept, F.xxhash64(*[F.col("h")[F.col("i") + k] for k in range(WIDTH)]).alias("shingle"))


def _size_partitions(items: DataFrame, share: float) -> DataFrame:
    """Each item with its different shingles, ascending, and its MinHash values.

    All items of a partition (sizes from one power of two to the next) keep as
    many values as its largest item needs, at most ``MOST_VALUES``."""
    hashed = items.select("item_id", _word_hashes(F.col("text")).alias("h"))
    sets = hashed.select("item_id", F.sort_array(F.array_distinct(window_hashes(F.col("h"), WIDTH))).alias("shingles")).where(F.size("shingles") > 0)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    needed = F.least(F.floor((1 - share) * largest) + 1, F.lit(MOST_VALUES)).cast("int")
    return sets.select("item_id", "shingles", F.slice("shingles", 1, needed).alias("values"))


def find_contamination(docs: DataFrame, items: DataFrame, share: float = 0.75) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``containment``, the share of the
    item's different five-word shingles that the document holds, where it is at
    least ``share``.

    ``docs`` has doc_id and text, ``items`` has item_id and text; A to Z match
    in either case.  Null texts and texts under five words match nothing.  Equal
    pairs of repeated rows come once; an empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession)
    parts = stage.put(_size_partitions(items, share), "items")
    texts = docs.select("doc_id", "text")
    values = parts.select(F.explode("values").alias("value")).distinct()
    candidates = stage.put(
        _document_shingles(texts).join(values, F.col("shingle") == F.col("value"), "left_semi").select("doc_id").distinct(), "candidates")
    held = _document_shingles(texts.join(candidates, "doc_id", "left_semi"))
    shingles = parts.select("item_id", F.size("shingles").alias("size"), "values", F.explode("shingles").alias("item_shingle"))
    shingles = shingles.withColumn("is_value", F.array_contains("values", F.col("item_shingle"))).drop("values")
    matched = held.join(shingles, F.col("shingle") == F.col("item_shingle")).select("doc_id", "item_id", "size", "is_value", "shingle").distinct()
    counted = matched.groupBy("doc_id", "item_id", "size").agg(F.count(F.lit(1)).alias("n"), F.max("is_value").alias("candidate"))
    return counted.where("candidate").select("doc_id", "item_id", (F.col("n") / F.col("size")).alias("containment")).where(F.col("containment") >= share)


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.75) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    found = find_contamination(docs, items, share).select("doc_id").distinct()
    return docs.join(Stage(docs.sparkSession).put(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)
