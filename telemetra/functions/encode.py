"""JSON messages for the bus topics: every field written, nulls as JSON null.

Times are ISO-8601 UTC text with six fraction digits and Z; a NaN number is
written as the text NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.functions.times import iso_utc
from telemetra.schemas import CANONICAL_FIELDS, DEAD_LETTER_FIELDS, KPI_FIELDS

_WRITE_NULLS = {"ignoreNullFields": "false"}


def _field(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "timestamp":
        return iso_utc(c)
    return c


def encode(fields) -> Column:
    """JSON object of the given (column, json name, type) fields, in order."""
    return F.to_json(F.struct(*[_field(col, kind).alias(js) for col, js, kind in fields]), _WRITE_NULLS)


def canonical_json() -> Column:
    return encode(CANONICAL_FIELDS)


def kpi_json() -> Column:
    return encode(KPI_FIELDS)


def dead_letter_json() -> Column:
    return encode(DEAD_LETTER_FIELDS)
