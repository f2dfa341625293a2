"""Device keys and time-series identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The device EUI inside raw payload text, found without parsing the JSON.
DEV_EUI_PATTERN = r'"devEui"\s*:\s*"([^"]+)"'

# Placeholder for a missing part of a source id.
UNKNOWN = "UNKNOWN"


def device_key(payload: Column) -> Column:
    """First non-empty ``"devEui": "..."`` value in the text, else null."""
    return F.nullif(F.regexp_extract(payload, DEV_EUI_PATTERN, 1), F.lit(""))


def source_id(tenant: Column, line: Column, process: Column, device_type: Column, metric: Column) -> Column:
    """tenant.line.process.device_type.metric with UNKNOWN for null parts; empty parts stay empty."""
    parts = [F.coalesce(c, F.lit(UNKNOWN)) for c in (tenant, line, process, device_type, metric)]
    return F.concat_ws(".", *parts)


def kpi_message_key(tenant: Column, line: Column) -> Column:
    """Message key of a KPI event: tenant|line, a null part written as empty text."""
    return F.concat(F.coalesce(tenant, F.lit("")), F.lit("|"), F.coalesce(line, F.lit("")))
