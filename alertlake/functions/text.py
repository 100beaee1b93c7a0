"""Text expressions: byte sizes, label normalization, HTTP dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 7231 HTTP-date in UTC, e.g. 'Mon, 02 Mar 2026 10:00:00 GMT'.
HTTP_DATE_PATTERN = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"


def utf8_len(c: Column) -> Column:
    return F.octet_length(c).cast("bigint")


def item_size(size_bytes: Column, item_key: Column, value: Column) -> Column:
    """Logged size of a cache item, else UTF-8 bytes of key plus value."""
    return F.coalesce(size_bytes,
                      F.coalesce(utf8_len(item_key), F.lit(0))
                      + F.coalesce(utf8_len(value), F.lit(0)))


def fold_spacing_case(c: Column) -> Column:
    """Trim, collapse inner white space runs to one space, lower-case.

    Letters are lowered one by one: a capital sigma never becomes a final one, and a
    dotted capital I becomes a plain i.
    """
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    return F.lower(F.translate(trimmed, "\u03a3\u0130", "\u03c3i"))


def is_blank(c: Column) -> Column:
    """Non-null and empty or white space only."""
    return c.isNotNull() & c.rlike(r"(?U)^\s*$")
