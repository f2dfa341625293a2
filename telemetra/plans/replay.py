"""Recovery of readings that the parser rejected only because a time in them had no zone.

Rejected records are parsed again with such times read as UTC.  A record that then parses is a duplicate
if the parser's events, or a record recovered before it in arrival order, hold the same device and frame
counter within the retransmission window, earlier or later.  Events and dead letters of the parser job
stay as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.encode import canonical_json
from telemetra.operators.dedup import DEDUP_KEY, RAW_ARRIVAL
from telemetra.operators.parse import NULL_EVENT, PARSE_FAILED, VALID, canonical_columns, classify, parse_envelope, parse_records_after_envelope
from telemetra.plans import parser_job
from telemetra.schemas import CANONICAL_COLUMNS, MESSAGE_COLUMNS, POSITION
from telemetra.settings import DEDUP_TTL_MS, DEFAULT_VALUE_PATH, PARSED_TOPIC, state_root
from telemetra.sinks.tables import append_new


def near_an_event(candidates: DataFrame, events: DataFrame, ttl_ms: int) -> DataFrame:
    """Positions of the candidates with an event of the same key at most ``ttl_ms`` away.

    Both sides meet in stretches of time as long as the window, where the events of a key are few.
    """
    stretch = lambda ms: F.floor(ms / F.lit(ttl_ms + 1))
    ms = F.unix_millis("edge_ingest_time")
    events = events.select(*DEDUP_KEY, ms.alias("event_ms"), stretch(ms).alias("stretch"))
    around = F.explode(F.array(*[stretch(F.col("ms")) + k for k in (-1, 0, 1)])).alias("stretch")
    met = candidates.select(*POSITION, *DEDUP_KEY, "ms", around).join(events, [*DEDUP_KEY, "stretch"])
    return met.where(F.abs(F.col("ms") - F.col("event_ms")) <= ttl_ms).select(*POSITION).distinct()


def first_of_each_burst(candidates: DataFrame, ttl_ms: int) -> DataFrame:
    """Positions of the candidates that are not near an accepted one, decided in arrival order.

    Of candidates with the same key and millisecond only the first can be accepted, so a key is folded
    over the different times that no event of the parser explains.
    """
    arrival = F.struct(*RAW_ARRIVAL)
    times = candidates.groupBy(*DEDUP_KEY, "ms").agg(F.min(arrival).alias("at"))
    keys = times.groupBy(*DEDUP_KEY).agg(F.sort_array(F.collect_list(F.struct("at", "ms"))).alias("times"))
    none = F.filter("times", lambda t: F.lit(False))
    far = lambda accepted, t: ~F.exists(accepted, lambda a: F.abs(a.ms - t.ms) <= ttl_ms)
    accepted = F.aggregate("times", none, lambda done, t: F.when(far(done, t), F.array_append(done, t)).otherwise(done))
    return keys.select(F.explode(accepted).alias("found")).select(*[f"found.at.{c}" for c in POSITION])


def replayed(raw: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH, ttl_ms: int = DEDUP_TTL_MS) -> DataFrame:
    """Every record that failed to parse, with ``outcome`` and, where recovered, its canonical event.

    ``outcome`` is still_failed, null_event, duplicate or recovered.  The message key comes along.
    """
    state_root(raw.sparkSession)
    processed = parser_job.parse_raw(raw, value_path, ttl_ms, carry=("key", "value")).checkpoint()
    failed = processed.where(F.col("outcome") == PARSE_FAILED).select(*MESSAGE_COLUMNS)
    again = classify(parse_records_after_envelope(parse_envelope(failed, zoneless=True), value_path, zoneless=True))
    again = again.withColumn("ms", F.unix_millis("edge_ingest_time")).checkpoint()
    candidates = again.where((F.col("outcome") == VALID) & F.col("dev_eui").isNotNull() & F.col("f_cnt").isNotNull())
    repeated = near_an_event(candidates, parser_job.canonical_events(processed), ttl_ms)
    new = first_of_each_burst(candidates.join(repeated, list(POSITION), "left_anti"), ttl_ms)
    again = again.join(new.withColumn("new", F.lit(True)), list(POSITION), "left")
    outcome = (
        F.when(F.col("outcome") == PARSE_FAILED, "still_failed")
        .when(F.col("outcome") == NULL_EVENT, "null_event")
        .when(F.col("new") | F.col("dev_eui").isNull() | F.col("f_cnt").isNull(), "recovered")
        .otherwise("duplicate")
    )
    told = again.select(*POSITION, "key", outcome.alias("outcome"), *canonical_columns())
    recovered = lambda c: F.when(F.col("outcome") == "recovered", F.col(c)).alias(c)
    return told.select(*POSITION, "key", "outcome", *[recovered(c) for c in CANONICAL_COLUMNS])


def publish_recovered(outcomes: DataFrame, out: str) -> str:
    """Publish recovered events to the topic of parsed events under ``out``, each once over all runs."""
    recovered = outcomes.where("outcome = 'recovered'")
    messages = recovered.select(
        F.lit(PARSED_TOPIC).alias("topic"), "key", canonical_json().alias("value"), "edge_ingest_time",
        F.col("topic").alias("source_topic"), "partition", "offset",
    )
    path = os.path.join(out, "topics", f"{PARSED_TOPIC}.recovered")
    append_new(messages, path, ("source_topic", "partition", "offset"), "edge_ingest_time")
    return path
