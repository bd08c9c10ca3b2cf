"""Views over stored tables: per-table views, date issues, child counts,
ancestor joins, the flat code view and row counts.

All are lazy DataFrames; register them with ``createOrReplaceTempView`` to
query them in SQL.  Joins go up the tables' first foreign key (many children
to one parent), so a parent with very many children is a skewed join key that
adaptive execution splits; counts are aggregated before they are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlshred.functions.dates import date_valid_flag, format_date, normalize_date
from xmlshred.layout import Layout

DATE_SUFFIX = "_DATE"
VALID_SUFFIX = "_DATE_VALID"


def with_dates(df: DataFrame, date_columns, valid_flags: bool = False) -> DataFrame:
    """Add ``<col>_DATE`` (and optionally ``<col>_DATE_VALID``) columns."""
    cols = [F.col(c) for c in df.columns]
    for c in date_columns:
        cols.append(normalize_date(F.col(c)).alias(c + DATE_SUFFIX))
    if valid_flags:
        for c in date_columns:
            cols.append(date_valid_flag(F.col(c)).alias(c + VALID_SUFFIX))
    return df.select(*cols)


def table_view(stored: dict[str, DataFrame], layout: Layout, table: str,
               date_columns: tuple[str, ...] = ()) -> DataFrame:
    """``vw_<T>``: the table's model columns; a table with date columns also
    gets a parsed ``<col>_DATE`` per date column (no validity flags)."""
    t = layout.table(table)
    df = stored[t.name].select(*t.model_columns)
    return with_dates(df, [c for c in date_columns if c in df.columns]) if date_columns else df


def date_issues(stored: dict[str, DataFrame], layout: Layout, table: str,
                date_columns: tuple[str, ...], shown: tuple[str, ...] = ()) -> DataFrame:
    """Rows where any date column is non-NULL and does not parse, with the
    row key, the ``shown`` columns and the raw date columns."""
    t = layout.table(table)
    dates = [c for c in date_columns if c in stored[t.name].columns]
    bad = reduce(lambda a, b: a | b,
                 [F.col(c).isNotNull() & normalize_date(F.col(c)).isNull() for c in dates])
    return stored[t.name].where(bad).select(t.key, *shown, *dates)


def child_counts(stored: dict[str, DataFrame], layout: Layout, parent: str) -> DataFrame:
    """``vw_<P>_WithCounts``: the parent's columns plus ``<Child>Count`` per
    direct child table, 0 when it has none.  The children's foreign keys are
    counted in one aggregation (partial, so a parent with many children costs
    one row per task before the shuffle) and joined once."""
    p = layout.table(parent)
    children = layout.children(p.name)
    base = stored[p.name].select(*p.model_columns)
    if not children:
        return base
    tagged = reduce(DataFrame.unionByName, [
        stored[c.name].select(F.col(c.parent_key).alias("_fk"), F.lit(c.name).alias("_child"))
        for c in children])
    counts = tagged.groupBy("_fk").pivot("_child", [c.name for c in children]).count()
    out = base.join(counts, base[p.key] == counts["_fk"], "left")
    return out.select(*[base[c] for c in p.model_columns],
                      *[F.coalesce(counts[c.name], F.lit(0)).cast("bigint").alias(c.name + "Count")
                        for c in children])


def ancestor_join(stored: dict[str, DataFrame], layout: Layout, start: str,
                  stop_at: str | None = None) -> DataFrame:
    """Rows of ``start`` widened with the columns of each ancestor, following
    the first foreign key upwards with left joins (a missing parent gives
    NULLs, never a lost row) and stopping at ``stop_at``, a root or a cycle.
    Columns are named ``<Table>__<column>``."""
    t = layout.table(start)
    df = stored[t.name].select(*[F.col(c).alias(f"{t.name}__{c}") for c in t.model_columns])
    child = t
    for anc in layout.ancestors(t.name):
        if stop_at and anc.name == stop_at:
            break
        a = stored[anc.name].select(*[F.col(c).alias(f"{anc.name}__{c}") for c in anc.model_columns])
        df = df.join(a, df[f"{child.name}__{child.parent_key}"] == a[f"{anc.name}__{anc.key}"], "left")
        child = anc
    return df


@dataclass(frozen=True)
class CodeViewSpec:
    """Which columns make up the flat code view.

    code_column: the column every branch table must have.
    context: output name -> (ancestor table, column, max length or None).
    date_table / date_columns: dates shown through ``format_date``.
    key_columns: output name -> table whose key it shows.
    """

    code_column: str
    code_output: str
    identifier_column: str
    context: dict = field(default_factory=dict)
    key_columns: dict = field(default_factory=dict)
    date_table: str | None = None
    date_columns: tuple[str, ...] = ()
    stop_at: str | None = None


def code_view(stored: dict[str, DataFrame], layout: Layout, spec: CodeViewSpec) -> DataFrame:
    """One row per row of every table that has the code column, with its
    context from its ancestors (UNION ALL; missing context is a typed NULL)."""
    branches = []
    for t in layout.tables.values():
        if not any(c.name.lower() == spec.code_column.lower() for c in t.columns):
            continue
        wide = ancestor_join(stored, layout, t.name, spec.stop_at)
        chain = [t] + [a for a in layout.ancestors(t.name)]

        def pick(table: str, column: str, dtype=T.StringType()):
            name = f"{table}__{column}"
            return F.col(name) if name in wide.columns else F.lit(None).cast(dtype)

        ident = F.lit(None).cast("string")
        for a in chain:
            if any(c.name == spec.identifier_column for c in a.columns):
                ident = F.col(f"{a.name}__{spec.identifier_column}")
                break
        cols = [F.col(f"{t.name}__{t.column(spec.code_column).name}").alias(spec.code_output),
                ident.alias(spec.identifier_column)]
        for out, table in spec.key_columns.items():
            tt = layout.table(table)
            cols.append(pick(tt.name, tt.key).alias(out))
        for out, (table, column, width) in spec.context.items():
            c = pick(table, column)
            cols.append((F.substring(c, 1, width) if width else c).alias(out))
        cols.append(F.lit(t.name).alias("SourceTable"))
        for opt in ("ChoiceParentOption", "ChoiceOption"):
            cols.append(pick(t.name, opt).alias(opt))
        for d in spec.date_columns:
            cols.append(format_date(pick(spec.date_table, d)).alias(d))
        branches.append(wide.select(*cols))
    if not branches:
        raise ValueError(f"no table has column {spec.code_column}")
    return reduce(DataFrame.unionByName, branches)


def table_row_counts(stored: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """(T, C): row count per stored table, upper-case names, 0 when empty."""
    parts = [stored[t].groupBy().agg(F.count(F.lit(1)).alias("C")).select(F.lit(t.upper()).alias("T"), "C")
             for t in layout.tables]
    return reduce(DataFrame.unionByName, parts)


def line_reports(parents: DataFrame, key: str, number: str, parts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``parents`` with an array column for each of ``parts`` (child rows, their
    text column): the texts of its child rows, null without any.

    Rows follow each other by ``number``; those without an integer there come
    last.  Ties are ordered by the text."""
    blank = r"^\s+|\s+$"
    text = F.regexp_replace(number, blank, "")
    place = F.when(text.rlike(r"^[+-]?[0-9]+$"), F.expr(f"try_cast(regexp_replace(`{number}`, r'{blank}', '') AS DECIMAL(38,0))"))
    for name, (rows, column) in parts.items():
        lines = F.sort_array(F.collect_list(F.struct(place.isNull().alias("last"), place.alias("place"), F.col(column).alias("text"))))
        parents = parents.join(rows.groupBy(key).agg(lines["text"].alias(name)), key, "left")
    return parents
