"""Parsing a JSON column once, whatever filters follow.

The optimizer pushes filters below projections by copying the projected
expressions into the filter, so a filter on a field of ``from_json(...)``
would parse every message again.  Producing the parsed struct from a
generator (one row per input row) keeps the parse in one place: predicates
on generated columns are not pushed below the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed_json(df: DataFrame, text: Column, schema: str, options: dict, name: str) -> DataFrame:
    """``df`` with the struct ``name``, which is ``from_json(text, schema, options)``, and a boolean.

    The boolean ``<name>_broken`` tells that the text is not one whole JSON value.
    """
    parsed = F.struct(F.from_json(text, schema, options).alias(name), not_one_json_value(text).alias(f"{name}_broken"))
    return df.select("*", F.inline(F.array(parsed)))


def not_one_json_value(text: Column) -> Column:
    """True when more follows the JSON value that the text begins with, or it is broken; false for null.

    ``from_json`` stops reading after the first value.  No rest fits both inside brackets and inside
    braces.  Only a rest that begins with a closing bracket fits inside brackets.  A blank text is no value
    and has no rest.
    """
    in_brackets = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(2)) > 1
    in_braces = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    return text.isNotNull() & (in_brackets | (text.contains("]") & in_braces))
