"""Masking of person identifiers and short value previews for the audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xmlshred.layout import Table

# Columns whose name contains this text (any case) hold person identifiers.
IDENTIFIER_MARK = "CPR"
PREVIEW_LENGTH = 64
ELLIPSIS = "…"


def is_identifier_column(name: str, mark: str = IDENTIFIER_MARK) -> bool:
    return mark.lower() in name.lower()


def mask_identifier(c) -> Column:
    """All characters but the last two become ``*``; two or fewer are all
    stars; NULL stays NULL and ``''`` stays ``''``."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    return F.when(n <= 2, F.repeat(F.lit("*"), n)) \
            .otherwise(F.concat(F.repeat(F.lit("*"), n - 2), F.substring(c, -2, 2)))


def mask_columns(df, mark: str = IDENTIFIER_MARK):
    """Mask every string column whose name contains ``mark``."""
    cols = []
    for f in df.schema.fields:
        if is_identifier_column(f.name, mark) and f.dataType.typeName() == "string":
            cols.append(mask_identifier(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def preview_item(name: str, c: Column, is_string: bool, mark: str = IDENTIFIER_MARK) -> Column:
    """``Name=value``: numbers plainly, strings masked when identifiers, cut
    to 64 characters plus an ellipsis, quoted with inner quotes doubled."""
    if is_string:
        v = mask_identifier(c) if is_identifier_column(name, mark) else c
        cut = F.when(F.length(v) > PREVIEW_LENGTH, F.concat(F.substring(v, 1, PREVIEW_LENGTH), F.lit(ELLIPSIS))) \
               .otherwise(v)
        shown = F.concat(F.lit("'"), F.replace(cut, F.lit("'"), F.lit("''")), F.lit("'"))
    else:
        shown = c.cast("string")
    return F.concat(F.lit(name + "="), F.coalesce(shown, F.lit("NULL")))


def preview(table: Table, supplied: dict[str, Column] | None = None, mark: str = IDENTIFIER_MARK) -> Column:
    """The preview of a table row's inserted values, in column order, key
    columns left out.  ``supplied`` maps a column to a condition saying that
    the row supplied it (default: the value is not NULL)."""
    items = []
    for col in table.columns:
        item = preview_item(col.name, F.col(col.name), col.is_string, mark)
        cond = (supplied or {}).get(col.name, F.col(col.name).isNotNull())
        items.append(F.when(cond, item))
    return F.concat_ws("; ", *items)
