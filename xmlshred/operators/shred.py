"""Shred nested documents into flat, keyed table rows.

Each table is a chain of ``explode`` steps from the parsed documents, one per
level, so a child row carries its parent's key in the same row: no join is
needed to connect tables.  Sibling arrays branch off separately (never two
explodes in one projection, which would multiply rows).

Keys are SHA-256 hex strings, deterministic for the same input on every run
and under any partitioning:

* root with no values (an anchor): the table name, the document text and the
  root's position in it;
* a fully supplied unique key: the table name and the typed key values (rows of
  a table with several unique keys have the key of the row that they join);
* any other row, with deduplication: the table name, the parent key and all
  typed values after defaults (so equal rows under one parent share a key,
  and children of a duplicate already point at the surviving row);
* deduplication off: the table name, the load id, the document and the
  element's position path.

Every output row also carries ``doc_id``, ``_file_order`` (lower-cased path),
``_path`` (1-based positions from the root), ``_wrapped``, ``_declared``,
``_doc_ok`` and its own ``_violations``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlshred.layout import Layout, Table
from xmlshred.operators.typing import LoadOptions, lit, q, value, violations

META = ["doc_id", "_file_order", "_doc_ok"]
ROW_META = ["_path", "_wrapped", "_declared", "_violations", "_nil"]


def _hash(parts: list[tuple[str, str]]) -> str:
    body = ", ".join(f"{lit(k)}, {v}" for k, v in parts)
    return f"sha2(to_json(named_struct({body})), 256)"


def _dedup_value(name: str, is_string: bool, opts: LoadOptions, of: str = "") -> str:
    if opts.fold_case and is_string:
        return f"lower(rtrim({of}{q(name)}))"
    return of + q(name)


def unique_keys(t: Table) -> list[tuple[str, ...]]:
    """Declared unique keys, then single ``xs:ID`` columns."""
    keys = list(t.unique_keys)
    keys += [(c.name,) for c in t.columns if c.unique and (c.name,) not in keys]
    return keys


def looked_up_by(layout: Layout) -> dict[str, str]:
    """For each table the one whose key tells whether a row is stored.

    A root without values is known by its document's text, and a text is stored
    whole or not at all.  So rows below such a root, without a unique key on the
    way, are stored if their root is; all others go by their own key."""
    tables = layout.tables.values()
    if any(len(unique_keys(t)) > 1 for t in tables):
        return {t.name: t.name for t in tables}
    ways = {t.name: [t, *layout.ancestors(t.name)] for t in tables}
    return {name: name if way[-1].columns or any(map(unique_keys, way)) else way[-1].name for name, way in ways.items()}


def unique_key_hashes(t: Table, opts: LoadOptions, of: str = "") -> list[str]:
    """For each unique key an expression for its hash, NULL unless it is fully supplied."""
    hashes = []
    for k in unique_keys(t):
        supplied = " AND ".join(f"{of}{q(n)} IS NOT NULL" for n in k)
        h = _hash([("t", lit(t.name)), ("k", lit("|".join(k)))]
                  + [(n, _dedup_value(n, t.column(n).is_string, opts, of)) for n in k])
        hashes.append(f"CASE WHEN {supplied} THEN {h} END")
    return hashes


def row_key(t: Table, opts: LoadOptions, has_parent: bool, of: str = "") -> str:
    """Key expression over the row's already computed value columns, which may
    be fields ``of`` a struct."""
    if not opts.dedup:
        return (f"sha2(concat_ws('/', {lit(t.name)}, {lit(opts.load_id)}, CAST(doc_id AS STRING), "
                f"array_join(_path, '.')), 256)")
    if not t.columns and t.parent is None:
        full = _hash([("t", lit(t.name)), ("doc", "_content_sha"), ("at", "_path")])
    else:
        parts = [("t", lit(t.name))]
        if has_parent:
            parts.append(("p", "_parent_key"))
        parts += [(c.name, _dedup_value(c.name, c.is_string, opts, of)) for c in t.columns]
        full = _hash(parts)
    branches = unique_key_hashes(t, opts, of)
    return f"coalesce({', '.join(branches + [full])})" if branches else full


def _finish(df: DataFrame, t: Table, opts: LoadOptions, has_parent: bool) -> DataFrame:
    """From exploded struct ``_r`` compute values, violations and the key."""
    keep = [c for c in META + ["_content_sha"] if c in df.columns]
    parent = ["_parent_key"] if has_parent else []
    path = "concat(_parent_path, array(_r._pos))" if has_parent else "array(_r._pos)"
    exprs = [f"{path} AS _path", "_r._wrapped AS _wrapped", "_r._declared AS _declared",
             f"{violations(t, '_r', opts)} AS _violations", "_r._nil AS _nil"]
    exprs += [f"{value(c, '_r', t, opts)} AS {q(c.name)}" for c in t.columns]
    df = df.selectExpr(*keep, *parent, *exprs, "_r")
    cols = [*[q(c) for c in keep], f"{row_key(t, opts, has_parent)} AS {q(t.key)}"]
    if has_parent:
        cols.append(f"_parent_key AS {q(t.parent_key)}")
    cols += ROW_META + [q(c.name) for c in t.columns] + ["_r"]
    return df.selectExpr(*cols)


def shred(parsed: DataFrame, layout: Layout, opts: LoadOptions = LoadOptions(),
          rekey: Callable[[Table, DataFrame], DataFrame] = lambda t, rows: rows) -> dict[str, DataFrame]:
    """All element rows of every table, with keys, before any rejection or
    deduplication.  ``parsed`` is the output of the document checks.  ``rekey``
    may change the keys of a table's rows before their children take them."""
    frames: dict[str, DataFrame] = {}
    for t in layout.tables.values():
        if t.parent is None:
            keep = [c for c in META + ["_content_sha"] if c in parsed.columns]
            base = parsed.select(*keep, F.explode(t.name).alias("_r"))
            frames[t.name] = rekey(t, _finish(base, t, opts, has_parent=False))
        else:
            p = frames[t.parent]
            keep = [c for c in META + ["_content_sha"] if c in p.columns]
            child = p.select(*keep, F.col(layout.tables[t.parent].key).alias("_parent_key"),
                             F.col("_path").alias("_parent_path"),
                             F.explode(F.col("_r")[t.name]).alias("_r"))
            frames[t.name] = rekey(t, _finish(child, t, opts, has_parent=True))
    return frames


def element_keys(parsed: DataFrame, layout: Layout, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """``table_name``, ``row_key``, ``parent_key`` and ``root_key`` of every element
    of every table, with its document and position, in one pass over the documents.

    Each step explodes one level of all tables at once: an element gives a row
    for itself and one for each child, which computes its key from its parent's."""
    meta = [*META, "_content_sha"]
    level = [t for t in layout.tables.values() if t.parent is None]
    types = {t.name: parsed.schema[t.name].dataType.elementType for t in level}
    arrays = {t.name: F.col(t.name) for t in level}
    no_text = F.lit(None).cast("string")
    rows = parsed.withColumns({"table_name": no_text, "row_key": no_text, "parent_key": no_text, "root_key": no_text, "_path": F.array().cast("array<int>")})
    done = ["table_name", "row_key", "parent_key", "root_key", "_path"]
    while level:
        def element(name: str | None, of: F.Column | None = None) -> F.Column:
            return F.struct(F.lit(name).cast("string").alias("table"), *[
                (of if t.name == name else F.lit(None).cast(types[t.name])).alias(t.name) for t in level])

        def elements(t: Table) -> F.Column:
            return F.coalesce(F.transform(arrays[t.name], lambda x: element(t.name, x)), nothing)

        itself = F.array(element(None))
        nothing = F.filter(itself, lambda e: F.lit(False))
        opened = rows.select(*meta, *done, F.explode(F.concat(itself if level[0].parent else nothing, *map(elements, level))).alias("e"))
        position = F.coalesce(*[F.col("e")[t.name]["_pos"] for t in level])
        values = {t.name: F.struct(*[F.expr(value(c, f"e.{q(t.name)}", t, opts)).alias(c.name) for c in t.columns]) for t in level if t.columns}
        typed = opened.select(
            *meta, "table_name", F.col("row_key").alias("_parent_key"), "parent_key", "root_key", "e",
            F.when(position.isNull(), F.col("_path")).otherwise(F.concat("_path", F.array(position))).alias("_path"),
            *[F.when(F.col("e.table") == n, v).alias(f"_v_{n}") for n, v in values.items()])
        key = F.col("_parent_key")
        for t in level:
            key = F.when(F.col("e.table") == t.name, F.expr(row_key(t, opts, t.parent is not None, f"{q(f'_v_{t.name}')}."))).otherwise(key)
        rows = typed.select(
            *meta, F.coalesce("e.table", "table_name").alias("table_name"), key.alias("row_key"),
            F.when(F.col("e.table").isNull(), F.col("parent_key")).otherwise(F.col("_parent_key")).alias("parent_key"), "root_key", "_path",
            *[F.col("e")[t.name].alias(t.name) for t in level])
        if level[0].parent is None:
            rows = rows.withColumn("root_key", F.col("row_key"))
        arrays = {c: F.col(t.name)[c] for t in level for c in t.children.values()}
        types = {c: types[t.name][c].dataType.elementType for t in level for c in t.children.values()}
        level = [layout.tables[c] for c in arrays]
    return rows.select(*META, *done)
