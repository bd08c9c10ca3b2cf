"""Identity constraints of the schema: unique values, keys and references that
hold within each element that declares them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlshred.layout import Column, Constraint, Layout
from xmlshred.operators.shred import shred
from xmlshred.operators.typing import q

INTEGERS = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _compared(c: Column) -> str:
    """Attributes are compared as written, leaves without outer blanks, and
    leaves of an integer type as numbers where they are some."""
    raw = f"_r.{q(c.name)}"
    if c.kind == "attribute":
        return raw
    text = f"regexp_replace({raw}, r'^\\s+|\\s+$', '')"
    if not isinstance(c.spark_type, INTEGERS):
        return text
    return f"coalesce(CAST(try_cast(CASE WHEN {text} rlike r'^[+-]?[0-9]+$' THEN {text} END AS DECIMAL(38,0)) AS STRING), {text})"


def identity_violations(parsed: DataFrame, layout: Layout) -> DataFrame:
    """``doc_id``, ``constraint_name`` and ``violations`` for each well-formed
    document that breaks a constraint of the schema: every element after the
    first with its value, every one without its key, and every reference
    without a match.  An element that lacks a value of a unique constraint or a
    reference is not checked."""
    frames, named = shred(parsed, layout), {c.name: c for c in layout.constraints}

    def rows(c: Constraint, depth: int) -> DataFrame:
        """The selected elements: the element in whose scope they lie, and their values."""
        parts = []
        for name, fields in c.fields.items():
            values = [F.expr(_compared(layout.tables[name].column(f))) for f in fields]
            parts.append(frames[name].select("doc_id", F.slice("_path", 1, depth).alias("scope"), F.array(*values).alias("value")))
        return reduce(DataFrame.union, parts)

    found, at = [], ["doc_id", "scope", "value"]
    for c in (c for c in layout.constraints if c.fields):
        depth = len(layout.ancestors(c.scope)) + 1
        own, full = rows(c, depth), F.forall("value", lambda v: v.isNotNull())
        if c.kind == "keyref":
            broken = own.where(full).join(rows(named[c.refer], depth).where(full).distinct(), at, "left_anti").select("doc_id", F.lit(1).alias("n"))
        else:
            broken = own.where(full).groupBy(*at).agg((F.count(F.lit(1)) - 1).alias("n")).select("doc_id", "n")
            if c.kind == "key":
                broken = broken.union(own.where(~full).select("doc_id", F.lit(1)))
        found.append(broken.groupBy("doc_id").agg(F.sum("n").alias("violations")).select("doc_id", F.lit(c.name).alias("constraint_name"), "violations"))
    return reduce(DataFrame.union, found).where("violations > 0")
