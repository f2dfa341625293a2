"""The parser job: raw topic records to canonical events and dead letters.

Each record is parsed (envelope, uplink, frame, reading), then deduplicated on
(dev_eui, f_cnt) in arrival order, and only then validated.  Records that failed
to parse bypass dedup and become PARSE_FAILED dead letters; a record that
survives dedup but lacks edge time, EUI or metric becomes a NULL_EVENT dead
letter, so it still suppresses later copies of its key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.dedup import DEDUP_KEY, RAW_ARRIVAL, dedup_ttl, find_hot_keys
from telemetra.operators.parse import (
    NULL_EVENT,
    PARSE_FAILED,
    VALID,
    canonical_columns,
    classify,
    parse_envelope,
    parse_records_after_envelope,
)
from telemetra.settings import DEDUP_TTL_MS, DEFAULT_VALUE_PATH

# Columns a parsed record needs downstream of dedup.
PARSED_COLUMNS = (
    "event_time", "edge_ingest_time", "tenant_id", "line_id", "process", "dev_eui", "device_type", "metric",
    "device_name", "value_num", "f_cnt", "battery_mv", "battery_status", "temperature", "humidity",
    "parse_error", "outcome", "detail",
)
RAW_POSITION = ("topic", "partition", "offset")


# A dedup key above this many records is decided by the parallel form for large keys.
LARGE_KEY_ROWS = 250_000
# Share of input records parsed to look for large keys.
SAMPLE_FRACTION = 0.001
# No stored record is smaller than this, so size / this bounds the record count.
MIN_RECORD_BYTES = 32


def large_dedup_keys(source: DataFrame, parse: Callable[[DataFrame], DataFrame],
                     threshold: int = LARGE_KEY_ROWS, fraction: float = SAMPLE_FRACTION) -> list[tuple] | None:
    """Dedup keys estimated to hold more than ``threshold`` records, from a parsed sample of the input.

    Skipped (None) when the input is too small to hold such a key.  Only the
    sample is parsed; a key left out is still decided exactly by the fold.
    """
    size = int(str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size // MIN_RECORD_BYTES < threshold:
        return None
    sample = parse(source.sample(fraction=fraction, seed=17))
    return find_hot_keys(sample, fraction, DEDUP_KEY, threshold) or None


def parse_and_dedup(
    parsed: DataFrame,
    order: Sequence[str] = RAW_ARRIVAL,
    carry: Sequence[str] = ("key", "value"),
    ttl_ms: int = DEDUP_TTL_MS,
    hot_keys: list[tuple] | None = None,
) -> DataFrame:
    """Parsed records with ``kept`` from dedup; records that failed to parse have kept null.

    ``order`` is the arrival order (it also names each record); ``carry`` lists
    extra input columns to keep next to the parsed fields.
    """
    cols = list(dict.fromkeys([*order, *carry, *PARSED_COLUMNS]))
    narrow = parsed.select(*cols).withColumn("_parsed_ok", F.col("parse_error").isNull())
    deduped = dedup_ttl(narrow, DEDUP_KEY, "edge_ingest_time", order, ttl_ms, eligible="_parsed_ok",
                        hot_keys=hot_keys)
    return deduped.withColumn("kept", F.when(F.col("_parsed_ok"), F.col("kept"))).drop("_parsed_ok")


def parse_raw(raw: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH, ttl_ms: int = DEDUP_TTL_MS,
              carry: Sequence[str] = ("key", "value"), large_key_rows: int = LARGE_KEY_ROWS,
              sample_fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Every raw record parsed, classified and marked by dedup."""

    def parse(df: DataFrame) -> DataFrame:
        return classify(parse_records_after_envelope(parse_envelope(df), value_path))

    hot = large_dedup_keys(raw, parse, large_key_rows, sample_fraction)
    return parse_and_dedup(parse(raw), RAW_ARRIVAL, carry, ttl_ms, hot)


def outcome_of(df: DataFrame) -> DataFrame:
    """Add final_outcome: parse_failed, duplicate, null_event or valid."""
    final = (
        F.when(F.col("outcome") == PARSE_FAILED, F.lit("parse_failed"))
        .when(~F.col("kept"), F.lit("duplicate"))
        .when(F.col("outcome") == NULL_EVENT, F.lit("null_event"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumn("final_outcome", final)


def canonical_events(processed: DataFrame, keep: Sequence[str] = RAW_POSITION) -> DataFrame:
    """Kept, valid records as canonical events, with the ``keep`` columns first."""
    valid = processed.filter(F.col("kept") & (F.col("outcome") == VALID))
    return valid.select(*keep, *canonical_columns())


def dead_letters(processed: DataFrame, keep: Sequence[str] = RAW_POSITION) -> DataFrame:
    """PARSE_FAILED records and kept NULL_EVENT records as dead letters.

    raw is the input text for PARSE_FAILED (the text ``null`` for a null value)
    and null for NULL_EVENT; original is always the input text; detail names the
    first missing field of a NULL_EVENT.
    """
    failed = F.col("outcome") == PARSE_FAILED
    letters = processed.filter(failed | (F.col("kept") & (F.col("outcome") == NULL_EVENT)))
    return letters.select(
        *keep,
        F.col("outcome").alias("reason"),
        F.when(F.col("outcome") == PARSE_FAILED, F.coalesce(F.col("value"), F.lit("null"))).alias("raw"),
        F.col("value").alias("original"),
        F.col("detail"),
        F.current_timestamp().alias("occurred_at"),
    )
