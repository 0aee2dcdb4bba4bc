"""String expressions shared by the intake and capacity operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def base_name(key: Column) -> Column:
    """Text after the last '/', or the whole key when it has none."""
    return F.substring_index(key, "/", -1)


def last_suffix(name: Column) -> Column:
    """Text from the last '.', when that '.' is not the first character; else ''."""
    return F.regexp_extract(name, r"(?s)^.+(\.[^.]*)$", 1)


def url_decode_once(key: Column) -> Column:
    """Decode a notification key once: '+' is a space, '%XX' a byte, bytes are UTF-8.

    A '%' not followed by two hex digits is kept as it is, so a key that
    was encoded twice keeps exactly one level of escapes.
    """
    escaped = F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def table_suffix(sheet: Column) -> Column:
    """Catalog name part for a sheet: lower case, each space and hyphen turned into '_'."""
    return F.translate(F.lower(sheet), " -", "__")


def first_token(name: Column) -> Column:
    """The text up to the first space, or the whole text when it has none."""
    return F.substring_index(name, " ", 1)


def strict_json(text: Column, schema: T.DataType) -> Column:
    """Parse text that is exactly one JSON object; anything else gives null.

    Spark's parser takes single quotes and ignores what follows the first
    value.  Inside the brackets of a list, trailing text is an error or a
    second element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # The lambda's argument keeps the parse from being written out twice.
    return F.get(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)
