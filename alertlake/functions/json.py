"""Typed access to members of parsed JSON (VARIANT) values.

Variant casts coerce (``"-70.7"`` becomes -70.7 and ``true`` becomes 1.0), so
members are only read as text or numbers after their stored kind is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kinds reported by schema_of_variant for JSON numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Characters JSON allows as insignificant white space.
JSON_BLANKS = "[ \\t\\n\\r]*"


def member(v: Column, path: str) -> Column:
    """The member at ``path`` as a variant; SQL null when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Kind of a variant value: STRING, BIGINT, DECIMAL(..), VOID for JSON null."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def text_member(v: Column, path: str) -> Column:
    """The member as text when it is a JSON string, else null."""
    m = member(v, path)
    return F.when(kind(m) == "STRING", F.variant_get(m, "$", "string"))


def number_member(v: Column, path: str) -> Column:
    """The member as a double when it is a JSON number, else null."""
    m = member(v, path)
    return F.when(kind(m).rlike(NUMBER_KIND), F.variant_get(m, "$", "double"))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(NUMBER_KIND), F.lit(False))


def integer_member(v: Column, path: str) -> Column:
    """The member when it is a JSON number without fraction or exponent that fits 64
    bits, else null."""
    m = member(v, path)
    return F.when(kind(m) == "BIGINT", F.variant_get(m, "$", "bigint"))


def parse_whole(text: Column) -> Column:
    """The text in parsed form, for ``is_whole`` and for paths that start with ``$[0]``.

    Spark's parsers ignore what follows the first value.  So the text is parsed as the
    first of two array elements, and its own digest, which it can't contain, as the
    second; that is found only if the text is one value.
    """
    digest = F.md5(text)
    both = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return F.struct(F.try_parse_json(both).alias("both"), digest.alias("digest"))


def is_whole(parsed: Column) -> Column:
    """True when a text given to ``parse_whole`` was one JSON value and nothing else."""
    return F.coalesce(F.try_variant_get(parsed["both"], "$[1]", "string") == parsed["digest"], F.lit(False))


def is_whole_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else."""
    return is_whole(parse_whole(text))


def allow_repeated_members(spark: SparkSession) -> None:
    """A repeated member name is valid JSON; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def starts_object(text: Column) -> Column:
    """True when JSON text starts with an object (leading blanks allowed)."""
    return F.coalesce(text.rlike("^" + JSON_BLANKS + "\\{"), F.lit(False))
