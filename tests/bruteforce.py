"""A plain-Python, row-at-a-time loader used only to check the Spark jobs.

It reads the requisition rules straight from their description: files in
lower-cased path order, unknown wrappers transparent, last non-blank leaf
wins, required leaves default to '' (MATNR 0), a file fails when it is not
well-formed, has a non-integer MATNR or a value longer than 255 characters
(trailing blanks ignored), and a row equal in all columns to an earlier row
under the same parent is not added (DSET rows equal when the text is).
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter

CHILDREN = {
    "DSET": {"rekv": "DSETREKV"},
    "DSETREKV": {"lprp": "DSETREKVLPRP", "mate": "DSETREKVMATE"},
    "DSETREKVMATE": {"lprp": "DSETREKVMATELPRP", "diag": "DSETREKVMATEDIAG", "makr": "DSETREKVMATEMAKR",
                     "mikr": "DSETREKVMATEMIKR", "konk": "DSETREKVMATEKONK"},
}
NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def leaves_of(table, layout_leaves):
    return layout_leaves[table]


def parse(text, layout_leaves):
    """Rows of one document: list of (table, parent_index, values) in
    document order, or None when the document is not well-formed."""
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        root = ET.fromstring(text.encode("utf-8"))
    except ET.ParseError:
        return None
    rows = [("DSET", None, ())]

    def visit(elem, table, idx):
        leaves = {}
        attrs = {"Inst": None, "Rekvnr": None}
        for k, v in elem.attrib.items():
            n = _local(k).lower()
            if n == "inst":
                attrs["Inst"] = v
            elif n == "rekvnr":
                attrs["Rekvnr"] = v

        def walk(container, via_unknown):
            for ch in container:
                if not isinstance(ch.tag, str):
                    continue
                name = _local(ch.tag)
                child = CHILDREN.get(table, {}).get(name.lower())
                if child:
                    rows.append([child, idx, None])
                    me = len(rows) - 1
                    rows[me][2] = visit(ch, child, me)
                elif len(ch):
                    walk(ch, True)
                elif not via_unknown and name in layout_leaves.get(table, ()):
                    if ch.text and ch.text.strip():
                        leaves[name] = ch.text

        walk(elem, False)
        if table == "DSET":
            return ()
        vals = [attrs["Inst"], attrs["Rekvnr"]]
        for leaf in layout_leaves[table]:
            v = leaves.get(leaf)
            if leaf == "MATNR":
                vals.append(v if v is not None else 0)
            else:
                vals.append(v if v is not None else "")
        return tuple(vals)

    visit(root, "DSET", 0)
    return [tuple(r) for r in rows]


def fails(rows, layout_leaves):
    for table, _, vals in rows:
        if table == "DSET":
            continue
        cols = ["Inst", "Rekvnr"] + list(layout_leaves[table])
        for c, v in zip(cols, vals):
            if c == "MATNR" and isinstance(v, str) and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                return True
            if isinstance(v, str) and len(v.rstrip(" ")) > 255:
                return True
    return False


def passing(docs, layout_leaves):
    """The parsed rows of each document that passes, in lower-cased path order:
    (doc_id, text, rows)."""
    for doc_id, path, text in sorted(docs, key=lambda d: (d[1].lower(), d[0])):
        rows = parse(text, layout_leaves)
        if rows is not None and not fails(rows, layout_leaves):
            yield doc_id, text, rows


def stored(docs, layout_leaves):
    """Each row that the load stores: (doc_id, table, values, parent's values,
    grandparent's values), the values by column name."""
    seen = set()
    for doc_id, text, rows in passing(docs, layout_leaves):
        keys, named = [], []
        for table, parent, vals in rows:
            names = ["Inst", "Rekvnr"] + list(layout_leaves.get(table, ()))
            own = {k: int(v.strip()) if isinstance(v, str) and k == "MATNR" else v for k, v in zip(names, vals)}
            key = ("DSET", text) if table == "DSET" else (table, keys[parent], tuple(own.values()))
            above, top = named[parent][:2] if parent is not None else (None, None)
            keys.append(key)
            named.append((own, above, top))
            if key not in seen:
                seen.add(key)
                yield doc_id, table, own, above, top


def load(docs, layout_leaves):
    """docs: list of (doc_id, path, xml).  Returns {(doc_id, table): rows_added}."""
    return dict(Counter((doc_id, table) for doc_id, table, *_ in stored(docs, layout_leaves)))
