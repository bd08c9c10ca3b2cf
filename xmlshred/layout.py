"""Table layout derived from an XML Schema.

The layout says which elements become tables, which attributes and leaves
become columns, their Spark types, nullability, facets and unique keys.  It is
built once per load on the Spark driver from the schema text (a few kilobytes)
and is then only an argument to the DataFrame operators.

Rules:

* every global element is a root table;
* a child element that repeats or has complex content becomes table
  ``<Parent><Child>``; a single simple child becomes a column;
* a repeated simple element becomes a child table with one value column;
* column order is key, parent key, ``ChoiceParentOption``, attributes,
  ``ChoiceOption``, elements;
* an attribute is nullable unless ``use="required"``; an element is nullable
  when ``minOccurs="0"`` or when it is a branch of a choice;
* ``xs:ID`` makes a column unique; so do ``xs:unique`` and ``xs:key`` of a global
  element that select the element itself.  Others hold within each element that
  declares them and make no key of a whole table;
* a global name declared in several namespaces is prefixed with the last
  segment of its namespace (``urn:x:sales`` + ``Order`` -> ``SalesOrder``).
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

XS = "{http://www.w3.org/2001/XMLSchema}"

# Spark type and default of each XSD built-in type.  String-like types share
# one entry; anything unknown is read as a string.
STRING_TYPES = (
    "string", "normalizedString", "token", "language", "Name", "NCName", "ID",
    "IDREF", "IDREFS", "NMTOKEN", "NMTOKENS", "ENTITY", "QName", "anyURI",
    "duration", "unsignedLong", "base64Binary", "hexBinary", "gYear",
    "gYearMonth", "gMonth", "gMonthDay", "gDay", "anySimpleType",
)
INTEGER_TYPES = {
    "int": T.LongType(),
    "long": T.LongType(),
    "integer": T.LongType(),
    "positiveInteger": T.LongType(),
    "negativeInteger": T.LongType(),
    "nonPositiveInteger": T.LongType(),
    "nonNegativeInteger": T.LongType(),
    "short": T.ShortType(),
    "byte": T.ByteType(),
    "unsignedByte": T.ShortType(),
    "unsignedShort": T.IntegerType(),
    "unsignedInt": T.LongType(),
}
# Inclusive value ranges of the integer types.  An ``int`` may be any number
# that its 64-bit column holds: article and specimen numbers outgrow 32 bits.
INTEGER_RANGES = {
    "long": (-(2 ** 63), 2 ** 63 - 1),
    "short": (-(2 ** 15), 2 ** 15 - 1),
    "byte": (-128, 127),
    "unsignedByte": (0, 255),
    "unsignedShort": (0, 65535),
    "unsignedInt": (0, 2 ** 32 - 1),
    "positiveInteger": (1, None),
    "negativeInteger": (None, -1),
    "nonPositiveInteger": (None, 0),
    "nonNegativeInteger": (0, None),
}

DEFAULT_STRING_LENGTH = 255
URI_STRING_LENGTH = 512
UNBOUNDED_STRING_ABOVE = 4000

KEY_SUFFIX = "Id"
CHOICE_OPTION = "ChoiceOption"
CHOICE_PARENT_OPTION = "ChoiceParentOption"


class LayoutError(ValueError):
    """The schema cannot be turned into a table layout."""


def column_name(raw: str) -> str:
    """Normalise a raw XML name into a column or table name part.

    Letters of any language are kept.  Non-alphanumerics become ``_``, outer ``_`` are trimmed, a leading digit
    gets ``N_``, a blank name becomes ``Unnamed``; each ``_``-separated part
    then has its first letter upper-cased and the parts are joined:
    ``order-no`` -> ``OrderNo``, ``1st`` -> ``N1st``.
    """
    if raw is None or not raw.strip():
        return "Unnamed"
    s = re.sub(r"[\W_]", "_", raw).strip("_")
    if not s:
        return KEY_SUFFIX
    if s[0].isdigit():
        s = "N_" + s
    return "".join(p[:1].upper() + p[1:] for p in s.split("_") if p)


def element_name(raw: str) -> str:
    """Name used for an element's column or table part: kept as written when
    it is already a plain identifier, otherwise normalised."""
    if re.fullmatch(r"[^\W\d_][^\W_]*", raw or ""):
        return raw
    return column_name(raw)


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


@dataclass(frozen=True)
class Column:
    name: str
    source: str
    kind: str  # attribute | element | text | choice_option | choice_parent_option
    xsd_type: str
    nullable: bool
    facets: tuple = ()
    unique: bool = False
    nillable: bool = False

    @property
    def facet(self) -> dict:
        return dict(self.facets)

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.xsd_type, self.facet)

    @property
    def is_string(self) -> bool:
        return isinstance(self.spark_type, T.StringType)


@dataclass(frozen=True)
class Constraint:
    """An ``xs:unique``, ``xs:key`` or ``xs:keyref``: it holds within each element
    of the table ``scope``, over the ``fields`` of the tables it selects."""

    name: str
    kind: str
    scope: str
    fields: dict[str, tuple[str, ...]]
    refer: str | None = None


@dataclass
class Table:
    name: str
    element: str
    namespace: str | None
    parent: str | None
    columns: list[Column] = field(default_factory=list)
    children: dict[str, str] = field(default_factory=dict)  # lower element name -> table
    unique_keys: list[tuple[str, ...]] = field(default_factory=list)
    choice_branches: tuple[str, ...] = ()  # element names of this table's choice
    branch_of_choice: bool = False  # this table is a branch of its parent's choice
    declaration: list = field(default_factory=list, repr=False, compare=False)  # parts of the element's declaration

    @property
    def key(self) -> str:
        return self.name + KEY_SUFFIX

    @property
    def parent_key(self) -> str | None:
        return self.parent + KEY_SUFFIX if self.parent else None

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def leaves(self) -> list[Column]:
        return [c for c in self.columns if c.kind in ("element", "text")]

    @property
    def attributes(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "attribute"]

    @property
    def model_columns(self) -> list[str]:
        cols = [self.key]
        if self.parent:
            cols.append(self.parent_key)
        return cols + [c.name for c in self.columns]


@dataclass
class Layout:
    tables: dict[str, Table]  # parents before children
    roots: dict[tuple[str | None, str], str]  # (namespace, element) -> table
    constraints: list[Constraint] = field(default_factory=list)

    def table(self, name: str) -> Table:
        for t in self.tables.values():
            if t.name.lower() == name.lower():
                return t
        raise KeyError(f"no table {name}")

    def children(self, name: str) -> list[Table]:
        t = self.table(name)
        return [self.tables[c] for c in t.children.values()]

    def ancestors(self, name: str) -> list[Table]:
        """Parent, grandparent, ... up to the root."""
        out, t = [], self.table(name)
        seen = {t.name}
        while t.parent and t.parent not in seen:
            t = self.tables[t.parent]
            seen.add(t.name)
            out.append(t)
        return out

    def root_for(self, namespace: str | None, element: str) -> str | None:
        """Root table for a document root: exact (namespace, name) first, then
        the bare name when only one root has it.  Names ignore case."""
        ns = namespace or None
        for (rns, rel), t in self.roots.items():
            if rns == ns and rel.lower() == element.lower():
                return t
        bare = [t for (_, rel), t in self.roots.items() if rel.lower() == element.lower()]
        return bare[0] if len(bare) == 1 else None

    def to_plain(self) -> dict:
        """A picklable, Spark-free description for the XML walker."""
        return {
            "roots": [[ns, el, t] for (ns, el), t in self.roots.items()],
            "tables": {
                t.name: {
                    "children": dict(t.children),
                    "attributes": {c.source.lower(): c.name for c in t.attributes},
                    "leaves": {c.source.lower(): c.name for c in t.columns if c.kind == "element"},
                    "value": next((c.name for c in t.columns if c.kind == "text"), None),
                    "choice": {b.lower(): b for b in t.choice_branches},
                }
                for t in self.tables.values()
            },
        }


def spark_type(xsd_type: str, facets: dict | None = None) -> T.DataType:
    facets = facets or {}
    if xsd_type in INTEGER_TYPES:
        return INTEGER_TYPES[xsd_type]
    if xsd_type == "decimal":
        p = facets.get("totalDigits")
        s = facets.get("fractionDigits")
        if p is None and s is None:
            p, s = 18, 6
        elif p is None:
            p = min(int(s) + 10, 38)
        elif s is None:
            s = 0
        p = max(1, min(int(p), 38))
        s = min(int(s), p)
        return T.DecimalType(p, s)
    if xsd_type == "boolean":
        return T.BooleanType()
    if xsd_type == "float":
        return T.FloatType()
    if xsd_type == "double":
        return T.DoubleType()
    if xsd_type == "date":
        return T.DateType()
    if xsd_type == "dateTime":
        return T.TimestampNTZType()
    return T.StringType()


def max_string_length(col: Column) -> int | None:
    """Column width for string columns; ``None`` when unbounded."""
    f = col.facet
    if "length" in f:
        n = int(f["length"])
    elif "maxLength" in f:
        n = int(f["maxLength"])
    elif col.xsd_type == "anyURI":
        n = URI_STRING_LENGTH
    else:
        n = DEFAULT_STRING_LENGTH
    return None if n > UNBOUNDED_STRING_ABOVE else n


class _SchemaReader:
    """The declarations that ``doc`` can refer to: its own first, then those
    of the other schemas."""

    def __init__(self, doc: ET.Element, docs: list[ET.Element]):
        self.named = {(local(d.tag), d.get("name")): d for part in [*docs, doc] for d in part}

    def declared(self, node: ET.Element) -> ET.Element:
        """What ``node`` refers to, or ``node`` itself."""
        if node.get("ref") is None:
            return node
        kind, name = local(node.tag), local(node.get("ref"))
        found = self.named.get((kind, name))
        if found is None and kind == "attribute":  # such as xml:lang
            return ET.Element(node.tag, name=name)
        if found is None:
            raise LayoutError(f"the schemas do not declare the {kind} {name}")
        return found

    def base(self, node: ET.Element) -> ET.Element | None:
        """The complex type that an extension or restriction starts from."""
        return self.named.get(("complexType", local(node.get("base", ""))))

    def attributes(self, node: ET.Element) -> dict[str, tuple[ET.Element, str | None]]:
        """Declaration and use of each attribute of a complex type, inherited
        and grouped ones included."""
        found = {}
        for child in node:
            kind = local(child.tag)
            if kind == "attribute":
                declared = self.declared(child)
                found[declared.get("name")] = declared, child.get("use")
            elif kind == "attributeGroup":
                found |= self.attributes(self.declared(child))
            elif kind in ("simpleContent", "complexContent"):
                found |= self.attributes(child)
            elif kind in ("extension", "restriction"):
                base = self.base(child)
                found |= (self.attributes(base) if base is not None else {}) | self.attributes(child)
        return {name: (a, use) for name, (a, use) in found.items() if use != "prohibited"}

    def particles(self, node: ET.Element, in_choice=False, optional=False, repeated=False):
        """The elements of a content model, those of nested, named and
        inherited groups included: (declaration, in a choice, optional, repeated)."""
        for child in node:
            kind = local(child.tag)
            if kind not in ("element", "sequence", "all", "choice", "group", "complexContent", "extension", "restriction"):
                continue
            least, most = child.get("minOccurs", "1"), child.get("maxOccurs", "1")
            state = in_choice or kind == "choice", optional or least == "0", repeated or most not in ("0", "1")
            if kind == "element":
                yield self.declared(child), *state
                continue
            if kind == "extension" and self.base(child) is not None:
                yield from self.particles(self.base(child), *state)
            yield from self.particles(self.declared(child), *state)

    def simple_type(self, el: ET.Element) -> tuple[str, tuple]:
        """(base XSD type, facets) of an element or attribute declaration."""
        name = local(el.get("type", ""))
        simple = self.named.get(("simpleType", name)) if name else el.find(f"{XS}simpleType")
        if simple is not None:
            return self._restriction(simple)
        ct = self.complex_type(el)
        if ct is not None:
            content = ct.find(f"{XS}simpleContent/*[@base]")
            return ("string", ()) if content is None else self.simple_type(ET.Element(el.tag, type=content.get("base")))
        return name or "string", ()

    def _restriction(self, st: ET.Element) -> tuple[str, tuple]:
        r = st.find(f"{XS}restriction")
        if r is None:
            return "string", ()
        base = local(r.get("base", "string"))
        facets = {}
        for f in r:
            name = local(f.tag)
            if name in ("length", "minLength", "maxLength", "totalDigits", "fractionDigits",
                        "minInclusive", "maxInclusive", "minExclusive", "maxExclusive"):
                facets[name] = f.get("value")
        if ("simpleType", base) in self.named:
            b, inherited = self._restriction(self.named["simpleType", base])
            merged = dict(inherited)
            merged.update(facets)
            return b, tuple(sorted(merged.items()))
        return base, tuple(sorted(facets.items()))

    def complex_type(self, el: ET.Element) -> ET.Element | None:
        ct = el.find(f"{XS}complexType")
        return self.named.get(("complexType", local(el.get("type", "")))) if ct is None else ct

    def is_complex(self, el: ET.Element) -> bool:
        """Whether the element holds other elements or attributes alone, not text."""
        ct = self.complex_type(el)
        return ct is not None and ct.find(f"{XS}simpleContent") is None


def build_layout(schemas: list[tuple[str, str | None]]) -> Layout:
    """Build one layout from (xsd text, target namespace) pairs."""
    docs = []
    for text, _ in schemas:
        root = ET.fromstring(text.encode("utf-8") if isinstance(text, str) else text)
        if local(root.tag) != "schema":
            raise LayoutError("not an XML Schema document")
        docs.append(root)
    globals_ = []
    for doc, (_, tns) in zip(docs, schemas):
        ns = doc.get("targetNamespace") or tns or None
        for el in doc.findall(f"{XS}element"):
            globals_.append((ns, el, doc))
    if not globals_:
        raise LayoutError("the schema declares no global element")
    name_count: dict[str, int] = {}
    for _, el, _ in globals_:
        name_count[el.get("name").lower()] = name_count.get(el.get("name").lower(), 0) + 1

    tables: dict[str, Table] = {}
    roots: dict[tuple[str | None, str], str] = {}
    for ns, el, doc in globals_:
        raw = el.get("name")
        if name_count[raw.lower()] > 1:
            seg = re.split(r"[:/]", ns or "")[-1] or "Ns"
            tname = column_name(seg + "_" + raw)
        else:
            tname = element_name(raw)
        if tname in tables:
            raise LayoutError(f"two global elements map to table {tname}")
        roots[(ns, raw)] = tname
        _add_table(_SchemaReader(doc, docs), tables, el, tname, ns, parent=None, stack=[])
    layout = Layout(tables=tables, roots=roots)
    for t in tables.values():
        for node in t.declaration:
            if local(node.tag) in ("unique", "key", "keyref"):
                constraint = _constraint(layout, t, node)
                layout.constraints.append(constraint)
                if constraint.kind != "keyref" and t.parent is None and constraint.fields == {t.name: constraint.fields.get(t.name)}:
                    t.unique_keys.append(constraint.fields[t.name])
    return layout


def _selected(layout: Layout, scope: Table, path: str) -> list[Table]:
    """The tables that a selector's path leads to from ``scope``."""
    path = path.strip()
    steps = [local(x) for x in path.removeprefix(".//").removeprefix("./").split("/")]
    found = [scope]
    if path.startswith(".//"):  # at any depth
        name = steps.pop(0)
        found = [t for t in layout.tables.values() if t.element == name and scope in layout.ancestors(t.name)]
    for step in steps:
        if step != ".":
            found = [layout.tables[t.children[step.lower()]] for t in found if step.lower() in t.children]
    return found


def _constraint(layout: Layout, scope: Table, node: ET.Element) -> Constraint:
    part = {kind: [x.get("xpath", "") for x in node if local(x.tag) == kind] for kind in ("selector", "field")}
    fields = {}
    for t in (t for path in part["selector"][0].split("|") for t in _selected(layout, scope, path)):
        columns = []
        for path in part["field"]:
            name, kinds = local(path.strip().removeprefix("./").lstrip("@")), ("attribute",) if "@" in path else ("element",)
            found = [c.name for c in t.columns if (c.source.lower() == name.lower() and c.kind in kinds) or (name == "." and c.kind == "text")]
            if not found:
                raise LayoutError(f"the field {path} of {node.get('name')} is no column of {t.name}")
            columns += found
        fields[t.name] = tuple(columns)
    return Constraint(node.get("name"), local(node.tag), scope.name, fields, local(node.get("refer", "")) or None)


def _add_column(t: Table, column: Column) -> None:
    """Add ``column``.  One element declared in several places of a content
    model is one column, nullable only if each of them is."""
    if column.name.lower() in (t.key.lower(), (t.parent_key or t.key).lower()):
        raise LayoutError(f"column {column.name} of {t.name} clashes with a key column")
    for k, old in enumerate(t.columns):
        if old.name.lower() != column.name.lower():
            continue
        if (old.source.lower(), old.kind) != (column.source.lower(), column.kind):
            raise LayoutError(f"{old.source} and {column.source} would share column {old.name} of {t.name}")
        t.columns[k] = replace(
            old, xsd_type="string" if "string" in (old.xsd_type, column.xsd_type) else old.xsd_type,
            nullable=old.nullable and column.nullable)
        return
    t.columns.append(column)


def _value_column(reader: _SchemaReader, el: ET.Element) -> Column:
    """The column for an element's own text, in a table of its own."""
    xsd_type, facets = reader.simple_type(el)
    return Column(element_name(el.get("name")), el.get("name"), "text", xsd_type, True, facets,
                  xsd_type == "ID", el.get("nillable") == "true")


def _add_table(reader, tables, el, tname, ns, parent, stack, branch=False):
    ct = reader.complex_type(el)
    if ct is not None and ct in stack:
        raise LayoutError(f"recursive element {el.get('name')} is not supported")
    t = Table(name=tname, element=el.get("name"), namespace=ns, parent=parent, branch_of_choice=branch, declaration=list(el))
    tables[tname] = t
    if branch:
        t.columns.append(Column(CHOICE_PARENT_OPTION, CHOICE_PARENT_OPTION, "choice_parent_option", "string", True))
    for raw, (a, use) in (reader.attributes(ct) if ct is not None else {}).items():
        xsd_type, facets = reader.simple_type(a)
        _add_column(t, Column(column_name(raw), raw, "attribute", xsd_type, use != "required", facets, xsd_type == "ID"))
    if not reader.is_complex(el):
        _add_column(t, _value_column(reader, el))
        return
    particles = list(reader.particles(ct))
    t.choice_branches = tuple(p.get("name") for p, in_choice, _, _ in particles if in_choice)
    if t.choice_branches:
        t.columns.append(Column(CHOICE_OPTION, CHOICE_OPTION, "choice_option", "string", True))
    # An element declared in several places has one type, and a table of its own if it repeats in one of them.
    children = {p.get("name"): (p, in_choice) for p, in_choice, _, repeated in particles if repeated or reader.is_complex(p)}
    for p, in_choice, optional, _ in particles:
        raw = p.get("name")
        if raw in children:
            continue
        xsd_type, facets = reader.simple_type(p)
        _add_column(t, Column(element_name(raw), raw, "element", xsd_type, optional or in_choice,
                              facets, xsd_type == "ID", p.get("nillable") == "true"))
    for raw, (p, in_choice) in children.items():
        cname = tname + element_name(raw)
        if cname in tables:
            raise LayoutError(f"two elements map to table {cname}")
        t.children[raw.lower()] = cname
        if reader.is_complex(p):
            _add_table(reader, tables, p, cname, ns, tname, [*stack, ct], branch=in_choice)
        else:
            tables[cname] = Table(name=cname, element=raw, namespace=ns, parent=tname, columns=[_value_column(reader, p)])
