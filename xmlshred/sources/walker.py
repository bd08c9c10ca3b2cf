"""Turn XML documents into nested rows laid out by a table layout.

This is the parse step of a load.  It runs on executors through
``DataFrame.mapInArrow``: each task parses its documents with the standard
library's expat-based parser and emits one row per document with an array of
structs for each root table, which nest one array of child structs per child table.  Everything after
it (typing, checks, keys, deduplication, views) is Spark column expressions.

Per element the walker applies the loader's reading rules:

* a child whose name maps to a child table becomes a row of that table,
  numbered 1, 2, ... among its siblings of the same table (``_pos``);
* a child with element content but no table is an unknown wrapper: it is
  recorded as skipped and its known descendants attach to the nearest mapped
  ancestor (``_wrapped`` marks a row whose XML parent was such a wrapper,
  ``_declared`` a row reached without any wrapper on its path);
* a leaf whose text has no non-blank character counts as absent; of repeated
  leaves the last non-blank one wins; leaves marked ``xsi:nil`` and absent
  otherwise are listed in ``_nil``; unknown leaves are dropped;
* attributes map by local name; an empty attribute stays ``''``;
* names match ignoring case and namespace prefixes; the root is routed by
  its (namespace, local name).  A root without a table is an envelope: it is
  recorded as skipped, and the roots in it are read as if each were a document's.

A document that is not well-formed gets ``well_formed = false`` and an error
message that holds no content.  A document type declaration is read, but
external entities are never opened: a document that uses one fails.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from xmlshred.layout import Layout
from xmlshred.llm.arrow_rows import slices

XSI_NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"
XSI_NS = "{http://www.w3.org/2001/XMLSchema-instance}"
# Output rows are flushed once this many elements are buffered.
FLUSH_ELEMENTS = 20000

SKIP_STRUCT = T.StructType([
    T.StructField("element", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.ArrayType(T.IntegerType())),
])


def table_struct(layout: Layout, name: str) -> T.StructType:
    t = layout.tables[name]
    fields = [
        T.StructField("_pos", T.IntegerType()),
        T.StructField("_wrapped", T.BooleanType()),
        T.StructField("_declared", T.BooleanType()),
        T.StructField("_nil", T.ArrayType(T.StringType())),
    ]
    if t.choice_branches:
        fields.append(T.StructField("_choice", T.StringType()))
    for c in t.columns:
        if c.kind in ("attribute", "element", "text"):
            fields.append(T.StructField(c.name, T.StringType()))
    for child in t.children.values():
        fields.append(T.StructField(child, T.ArrayType(table_struct(layout, child))))
    return T.StructType(fields)


def parsed_schema(layout: Layout, carry: T.StructType) -> T.StructType:
    fields = list(carry.fields) + [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("root_ns", T.StringType()),
        T.StructField("root_name", T.StringType()),
        T.StructField("root_table", T.StringType()),
        T.StructField("unknown_elements", T.IntegerType()),
        T.StructField("reattached", T.IntegerType()),
        T.StructField("skipped", T.ArrayType(SKIP_STRUCT)),
    ]
    for root in dict.fromkeys(layout.roots.values()):
        fields.append(T.StructField(root, T.ArrayType(table_struct(layout, root))))
    return T.StructType(fields)


def _local(tag: str) -> tuple[str | None, str]:
    if tag[:1] == "{":
        ns, _, name = tag[1:].partition("}")
        return ns, name
    return None, tag


class DocWalker:
    def __init__(self, plain: dict):
        self.tables = plain["tables"]
        self.roots = plain["roots"]

    def route(self, ns, name):
        low = name.lower()
        for rns, rel, t in self.roots:
            if (rns or None) == (ns or None) and rel.lower() == low:
                return t
        bare = [t for _, rel, t in self.roots if rel.lower() == low]
        return bare[0] if len(bare) == 1 else None

    def walk(self, text: str) -> dict:
        out = {"well_formed": False, "error": None, "root_ns": None, "root_name": None,
               "root_table": None, "unknown_elements": 0, "reattached": 0, "skipped": []}
        if text is None:
            out["error"] = "empty document"
            return out
        if text[:1] == "\ufeff":
            text = text[1:]
        try:
            parser = ET.XMLParser(encoding="utf-8")
            parser.feed(text.encode("utf-8"))
            root = parser.close()
        except ET.ParseError as e:
            out["error"] = f"not well-formed XML: {e}"
            return out
        except ValueError as e:
            out["error"] = f"not well-formed XML: {type(e).__name__}"
            return out
        out["well_formed"] = True
        ns, name = _local(root.tag)
        out["root_ns"], out["root_name"] = ns, name
        self.unknown = self.reattached = self.count = 0
        self.skipped = []
        for elem, table in self.roots_in(root):
            rows = out.setdefault(table, [])
            rows.append(self.root_row(elem, table, len(rows) + 1))
            out["root_table"] = out["root_table"] or table
        if out["root_table"] is None:
            out["error"] = f"root element {name} has no table"
            return out
        out["unknown_elements"] = self.unknown
        out["reattached"] = self.reattached
        out["skipped"] = self.skipped
        return out

    def roots_in(self, root):
        """The outermost elements with a root table, in document order."""
        inside = [iter([root])]
        while inside:
            elem = next(inside[-1], None)
            if elem is None:
                inside.pop()
                continue
            table = self.route(*_local(elem.tag)) if isinstance(elem.tag, str) else None
            if table is not None:
                yield elem, table
            elif len(elem):
                self.unknown += 1
                self.skipped.append({"element": _local(elem.tag)[1], "table": None, "path": []})
                inside.append(iter(elem))

    def root_row(self, elem, table, pos, counters=None):
        """The row of a root.  ``counters`` go on numbering the children of one that is read in pieces."""
        row, value = self.row(elem, table, pos, False, True, [], counters), self.tables[table]["value"]
        if value and elem.text and not elem.text.isspace():
            row[value] = elem.text
        elif value and elem.get(XSI_NIL) in ("true", "1"):
            row["_nil"] = [value]
        return row

    def row(self, elem, table, pos, wrapped, declared, path, counters=None):
        spec = self.tables[table]
        self.count += 1
        row = {"_pos": pos, "_wrapped": wrapped, "_declared": declared}
        attrs = spec["attributes"]
        for k, v in elem.attrib.items():
            if k.startswith(XSI_NS):
                continue
            col = attrs.get(_local(k)[1].lower())
            if col is not None:
                row[col] = v
        state = {
            "leaves": {}, "nil": [], "choice": None,
            "children": {c: [] for c in spec["children"].values()},
            "counters": Counter() if counters is None else counters,
        }
        my_path = path + [pos]
        self.fill(elem, table, spec, state, declared, my_path)
        row.update(state["leaves"])
        row["_nil"] = [c for c in state["nil"] if c not in state["leaves"]]
        if spec["choice"]:
            row["_choice"] = state["choice"]
        row.update(state["children"])
        return row

    def fill(self, elem, table, spec, state, declared, path):
        """Read the children of ``elem`` and of unknown wrappers in it, in
        document order.  Only tables nest by recursion, as deep as the layout."""
        inside = [iter(elem)]
        while inside:
            ch = next(inside[-1], None)
            if ch is None:
                inside.pop()
                continue
            via_unknown = len(inside) > 1
            tag = ch.tag
            if not isinstance(tag, str):
                continue
            name = _local(tag)[1]
            low = name.lower()
            child_table = spec["children"].get(low)
            if spec["choice"] and low in spec["choice"] and state["choice"] is None:
                state["choice"] = spec["choice"][low]
            if child_table is not None:
                state["counters"][child_table] += 1
                n = state["counters"][child_table]
                if via_unknown:
                    self.reattached += 1
                child_spec = self.tables[child_table]
                if child_spec["value"] is not None and len(ch) == 0:
                    txt = ch.text
                    nil = []
                    if not txt or txt.isspace():
                        txt = None
                        if ch.get(XSI_NIL) in ("true", "1"):
                            nil = [child_spec["value"]]
                    self.count += 1
                    state["children"][child_table].append({
                        "_pos": n, "_wrapped": via_unknown, "_declared": declared and not via_unknown,
                        "_nil": nil, child_spec["value"]: txt})
                else:
                    state["children"][child_table].append(
                        self.row(ch, child_table, n, via_unknown, declared and not via_unknown, path))
            elif len(ch):
                self.unknown += 1
                self.skipped.append({"element": name, "table": table, "path": list(path)})
                inside.append(iter(ch))
            elif not via_unknown:
                col = spec["leaves"].get(low)
                if col is None:
                    continue
                txt = ch.text
                if txt and not txt.isspace():
                    state["leaves"][col] = txt
                elif ch.get(XSI_NIL) in ("true", "1") and col not in state["nil"]:
                    state["nil"].append(col)


def _to_arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def parse_documents(docs: DataFrame, layout: Layout, text_col: str = "xml",
                    carry: list[str] | None = None) -> DataFrame:
    """Parse the ``text_col`` of ``docs`` into nested rows.

    ``carry`` columns are copied through unchanged (default: all columns but
    the text).  The result has one row per input row."""
    carry = carry if carry is not None else [c for c in docs.columns if c != text_col]
    carry_schema = T.StructType([docs.schema[c] for c in carry])
    out_schema = parsed_schema(layout, carry_schema)
    plain = layout.to_plain()
    arrow_schema = _to_arrow_schema(out_schema)
    parsed_names = arrow_schema.names[len(carry):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = DocWalker(plain)

        def nested(docs: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
            """``docs`` with what was read from them.  Carried columns stay in Arrow."""
            columns = [docs.column(c).cast(arrow_schema.field(c).type) for c in carry]
            columns += [pa.array([r.get(n) for r in rows], arrow_schema.field(n).type) for n in parsed_names]
            return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

        for part in slices(batches, text_col):
            rows, start, buffered = [], 0, 0
            for i in range(part.num_rows):
                walker.count = 0
                rows.append(walker.walk(part.column(text_col)[i].as_py()))
                buffered += walker.count + 1
                if buffered >= FLUSH_ELEMENTS or i == part.num_rows - 1:
                    yield nested(part.slice(start, len(rows)), rows)
                    rows, start, buffered = [], i + 1, 0

    return docs.select(*dict.fromkeys([*carry, text_col])).mapInArrow(run, out_schema)
