"""Typing, defaults and constraint checks as Spark SQL expressions.

Every function here takes the SQL expression of one element row's struct (as
produced by the XML walker) and returns SQL text, so the same rules run on
nested documents (inside ``transform`` / ``filter`` lambdas) and on flat
table rows, and a whole table's rules reach Spark as a few expressions.

* ``typed``: leaf text to the column's Spark type behind an XSD lexical check
  (``try_cast`` alone would accept ``yes`` as a boolean or ``1e2`` as a
  decimal); surrounding blanks are ignored for non-string types.  A date with
  a time keeps its fraction and becomes UTC if it names a zone.
* ``value``: the typed value after defaults: a missing required value gets its
  type's default ('' / 0 / 1900-01-01 / false); with ``respect_nillable`` a
  leaf marked ``xsi:nil`` stays NULL instead.
* ``violations``: ``type`` (present but not convertible), ``length`` (after
  removing trailing blanks; exact length wins over min/max, and string width
  limits the length), ``range`` (inclusive / exclusive bounds).  NULL passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from xmlshred.layout import INTEGER_RANGES, Column as Col, Table, max_string_length

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLOAT_RE = r"^([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)|-?INF|NaN)$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_ZONE_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_TIME_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"
_BOOL_RE = r"^(true|false|1|0)$"
_NON_BLANK = r"\S"
_OUTER_BLANKS = r"^\s+|\s+$"

VIOLATION = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
])
VIOLATION_SQL = "array<struct<table_name:string,column_name:string,rule:string>>"


@dataclass(frozen=True)
class LoadOptions:
    """How a load reads and stores rows.

    dedup: skip rows equal to a kept or stored row (unique key first, else all
        columns under the same parent); off appends every element.
    respect_nillable: store ``xsi:nil`` leaves as NULL instead of defaults.
    fold_case: compare strings ignoring case and trailing blanks when
        deduplicating (binary comparison otherwise).
    load_id: tells loads apart when dedup is off, so a reload appends.
    """

    dedup: bool = True
    respect_nillable: bool = False
    fold_case: bool = False
    load_id: str = ""


def q(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rx(pattern: str) -> str:
    """A raw SQL string literal for a regular expression."""
    return "r'" + pattern + "'"


def raw_text(col: Col, r: str, table: Table) -> str:
    """Raw text of a column as the walker delivered it (NULL when absent)."""
    if col.kind == "choice_option":
        return f"{r}._choice"
    if col.kind == "choice_parent_option":
        return lit(table.element)
    return f"{r}.{q(col.name)}"


def present(col: Col, raw: str) -> str:
    if col.is_string:
        return f"({raw} IS NOT NULL)"
    return f"coalesce({raw} rlike {rx(_NON_BLANK)}, false)"


def _trim(raw: str) -> str:
    return f"regexp_replace({raw}, {rx(_OUTER_BLANKS)}, '')"


def typed(col: Col, raw: str) -> str:
    """Text to the column's type; NULL when absent or not of the lexical form."""
    st = col.spark_type
    if isinstance(st, T.StringType):
        return raw
    v = _trim(raw)
    x = col.xsd_type
    sql_type = st.simpleString()
    if isinstance(st, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        dec = f"try_cast(CASE WHEN {v} rlike {rx(_INT_RE)} THEN {v} END AS DECIMAL(38,0))"
        lo, hi = INTEGER_RANGES.get(x, (None, None))
        conds = []
        if lo is not None:
            conds.append(f"d >= CAST({lo} AS DECIMAL(38,0))")
        if hi is not None:
            conds.append(f"d <= CAST({hi} AS DECIMAL(38,0))")
        ok = " AND ".join(conds) or "true"
        # the parsed number is bound once as ``d`` and checked against the
        # XSD type's own range before it is narrowed
        return (f"aggregate(array({dec}), CAST(NULL AS {sql_type}), "
                f"(acc, d) -> CASE WHEN {ok} THEN try_cast(d AS {sql_type}) END)")
    if isinstance(st, T.DecimalType):
        return f"CASE WHEN {v} rlike {rx(_DEC_RE)} THEN try_cast({v} AS {sql_type}) END"
    if isinstance(st, T.BooleanType):
        return f"CASE WHEN {v} rlike {rx(_BOOL_RE)} THEN {v} IN ('true', '1') END"
    if isinstance(st, (T.FloatType, T.DoubleType)):
        w = f"regexp_replace(regexp_replace({v}, '^-INF$', '-Infinity'), '^INF$', 'Infinity')"
        return f"CASE WHEN {v} rlike {rx(_FLOAT_RE)} THEN try_cast({w} AS {sql_type}) END"
    if isinstance(st, T.DateType):
        return (f"CASE WHEN {v} rlike {rx(_DATE_RE)} AND substring({v}, 1, 4) <> '0000' "
                f"THEN try_to_date({v}, 'yyyy-MM-dd') END")
    if isinstance(st, T.TimestampNTZType):
        # read as UTC with its fraction; a zone is taken off afterwards
        zone = f"regexp_extract({v}, {rx(_ZONE_RE)}, 0)"
        sign = f"CASE WHEN {zone} LIKE '-%' THEN -1 ELSE 1 END"
        minutes = f"{sign} * (coalesce(try_cast(substring({zone}, 2, 2) AS INT), 0) * 60 + coalesce(try_cast(substring({zone}, 5, 2) AS INT), 0))"
        local = f"try_cast(regexp_replace({v}, {rx(_ZONE_RE)}, '') AS TIMESTAMP_NTZ)"
        return (f"CASE WHEN {v} rlike {rx(_DATETIME_RE)} AND substring({v}, 1, 4) <> '0000' "
                f"THEN {local} - make_dt_interval(0, 0, {minutes}, 0) END")
    if x == "time":
        return f"CASE WHEN {v} rlike {rx(_TIME_RE)} THEN {v} END"
    return raw


def default_value(col: Col) -> str:
    st = col.spark_type
    if isinstance(st, T.StringType):
        return "''"
    if isinstance(st, T.BooleanType):
        return "false"
    if isinstance(st, T.DateType):
        return "DATE'1900-01-01'"
    if isinstance(st, T.TimestampNTZType):
        return "TIMESTAMP_NTZ'1900-01-01 00:00:00'"
    if col.xsd_type == "time":
        return "'00:00:00'"
    return f"CAST(0 AS {st.simpleString()})"


def value(col: Col, r: str, table: Table, opts: LoadOptions) -> str:
    """The stored value: typed, with the default filled in for a missing
    required value (a NULL from a failed conversion is not defaulted)."""
    raw = raw_text(col, r, table)
    t = typed(col, raw)
    if col.nullable or col.kind in ("choice_option", "choice_parent_option"):
        return t
    missing = f"NOT {present(col, raw)}"
    if opts.respect_nillable and col.kind in ("element", "text"):
        nil = f"array_contains(coalesce({r}._nil, array()), {lit(col.name)})"
        return f"CASE WHEN {missing} AND {nil} THEN NULL WHEN {missing} THEN {default_value(col)} ELSE {t} END"
    return f"CASE WHEN {missing} THEN {default_value(col)} ELSE {t} END"


def _literal(col: Col, text: str) -> str:
    st = col.spark_type
    if isinstance(st, T.DateType):
        return f"DATE{lit(text)}"
    if isinstance(st, (T.FloatType, T.DoubleType)):
        return f"CAST({lit(text)} AS DOUBLE)"
    if isinstance(st, (T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({lit(text)} AS DECIMAL(38,10))"
    return lit(text)


def checks(col: Col, raw: str, val: str) -> list[tuple[str, str]]:
    """(rule, failing condition) pairs for one column; NULL never fails."""
    out = []
    if col.kind not in ("attribute", "element", "text"):
        return out
    if not col.is_string:
        out.append(("type", f"({present(col, raw)} AND ({typed(col, raw)}) IS NULL)"))
    f = col.facet
    if col.is_string:
        n = f"length(rtrim({val}))"
        if "length" in f:
            out.append(("length", f"{n} <> {int(f['length'])}"))
        else:
            conds = []
            if "minLength" in f:
                conds.append(f"{n} < {int(f['minLength'])}")
            width = max_string_length(col)
            if width is not None:
                conds.append(f"{n} > {width}")
            if conds:
                out.append(("length", " OR ".join(conds)))
    ops = {"minInclusive": "<", "maxInclusive": ">", "minExclusive": "<=", "maxExclusive": ">="}
    bounds = [f"({val}) {ops[k]} {_literal(col, f[k])}" for k in ops if k in f]
    if bounds and not col.is_string:
        out.append(("range", " OR ".join(bounds)))
    return out


def violations(table: Table, r: str, opts: LoadOptions) -> str:
    """SQL for array<struct<table_name, column_name, rule>> of one row."""
    items = []
    for col in table.columns:
        raw = raw_text(col, r, table)
        val = value(col, r, table, opts)
        for rule, cond in checks(col, raw, val):
            items.append(f"CASE WHEN coalesce({cond}, false) THEN named_struct('table_name', {lit(table.name)}, "
                         f"'column_name', {lit(col.name)}, 'rule', {lit(rule)}) END")
    if not items:
        return f"CAST(array() AS {VIOLATION_SQL})"
    return f"filter(array({', '.join(items)}), v -> v IS NOT NULL)"


def nested_violations(layout, table: Table, r: str, opts: LoadOptions, depth: int = 0) -> str:
    """Violations of an element row and of all its descendants, computed on
    the nested document without exploding it."""
    parts = [violations(table, r, opts)]
    var = f"e{depth}"
    for child in table.children.values():
        inner = nested_violations(layout, layout.tables[child], var, opts, depth + 1)
        parts.append(f"coalesce(flatten(transform({r}.{q(child)}, {var} -> {inner})), "
                     f"CAST(array() AS {VIOLATION_SQL}))")
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"
