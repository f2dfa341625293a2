"""Edge history as the parser sees it: edge rows become envelope messages and are parsed.

Building the envelope and parsing it back returns the row's time, routing
fields and payload unchanged, so the envelope columns are taken straight from
the row; arrival order is received_at, then source_file, then id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.parse import classify, parse_records_after_envelope
from telemetra.plans import parser_job
from telemetra.settings import DEDUP_TTL_MS, DEFAULT_VALUE_PATH

EDGE_ARRIVAL = ("edge_ingest_time", "source_file", "id")


def edge_parsed(logs: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH) -> DataFrame:
    """Edge rows parsed as raw records, with no dedup."""
    env = logs.select(
        "source_file", "id", "topic",
        F.col("received_at").alias("edge_ingest_time"),
        "tenant_id", "line_id", "process", "device_type", "metric", "payload",
        F.lit(None).cast("string").alias("parse_error"),
    )
    return classify(parse_records_after_envelope(env, value_path))


def edge_processed(logs: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH, ttl_ms: int = DEDUP_TTL_MS,
                   carry=("topic",), large_key_rows: int = parser_job.LARGE_KEY_ROWS,
                   sample_fraction: float = parser_job.SAMPLE_FRACTION) -> DataFrame:
    """Edge rows parsed and marked by dedup in receive-time order."""
    hot = parser_job.large_dedup_keys(logs, lambda df: edge_parsed(df, value_path), large_key_rows, sample_fraction)
    return parser_job.parse_and_dedup(edge_parsed(logs, value_path), EDGE_ARRIVAL, carry, ttl_ms, hot)


def edge_canonical_events(logs: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH) -> DataFrame:
    """Valid canonical events of edge history, named by source_file and id."""
    processed = edge_processed(logs, value_path)
    return parser_job.canonical_events(processed, keep=("source_file", "id", "topic"))
