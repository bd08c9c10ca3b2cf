"""Text expressions shared by the corpus operators, as Spark SQL columns.

A word is a run of characters other than the blank and the control
characters tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it was."""
    return F.translate(text, UPPER, LOWER)


def window_hashes(hashes: Column, width: int) -> Column:
    """One 64-bit hash for each run of ``width`` neighbours in ``hashes``; an
    empty array for fewer.  ``hashes`` must be a stored column, as each element
    reads it ``width`` times."""
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    return F.when(
        F.size(hashes) >= width,
        F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(width)])),
    ).otherwise(F.array().cast("array<bigint>"))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, so that no column name of the
    caller can clash with one that an operator adds."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
