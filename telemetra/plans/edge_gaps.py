"""Edge log rows that never reached the raw topics, and their publication.

A row has arrived if a readable raw record, on any topic, has the same device and frame counter and a
gateway time within the retransmission window, earlier or later.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.identity import device_key
from telemetra.operators.dedup import DEDUP_KEY
from telemetra.operators.parse import parse_envelope, parse_uplink
from telemetra.plans.edge_jobs import edge_parsed
from telemetra.settings import DEDUP_TTL_MS
from telemetra.sinks.tables import append_new
from telemetra.sources.edge_logs import envelope_value

EDGE_KEY = ("source_file", "id")


def _time() -> Column:
    return F.unix_millis("edge_ingest_time")


def _stretch(window_ms: int) -> Column:
    """Number of the stretch of time in which any two records are at most ``window_ms`` apart."""
    return F.floor(_time() / F.lit(window_ms + 1))


def arrivals(raw: DataFrame, window_ms: int = DEDUP_TTL_MS) -> DataFrame:
    """What raw records lie in and beside each stretch of time, one row per device, counter and stretch.

    ``here`` tells whether the stretch itself has any; ``before`` is the latest time in the stretch before it
    and ``after`` the earliest in the one after it.  However often a device repeats a counter, a stretch has
    one row.
    """
    parsed = parse_uplink(parse_envelope(raw)).where("parse_error IS NULL AND edge_ingest_time IS NOT NULL")
    seen = parsed.groupBy(*DEDUP_KEY, _stretch(window_ms).alias("stretch")).agg(
        F.min(_time()).alias("first"), F.max(_time()).alias("last")
    )
    side = F.col("side")
    beside = seen.withColumn("side", F.explode(F.array(*[F.lit(k) for k in (-1, 0, 1)])))
    return beside.groupBy(*DEDUP_KEY, (F.col("stretch") + side).alias("stretch")).agg(
        F.max(side == 0).alias("here"),
        F.max(F.when(side == 1, F.col("last"))).alias("before"),
        F.min(F.when(side == -1, F.col("first"))).alias("after"),
    )


def unmatchable() -> Column:
    """Why a parsed edge row cannot be looked for or published; null if it can."""
    reason = F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
    for column in (*DEDUP_KEY, "topic"):
        reason = reason.when(F.col(column).isNull(), F.lit(f"no {column}"))
    return reason


def gaps(logs: DataFrame, raw: DataFrame, window_ms: int = DEDUP_TTL_MS) -> tuple[DataFrame, DataFrame]:
    """Messages of the edge rows that have not arrived, and the rows that cannot be matched, with the reason.

    A row that the logs repeat counts once.
    """
    parsed = edge_parsed(logs).withColumn("reason", unmatchable())
    aside = parsed.where("reason IS NOT NULL").select(*EDGE_KEY, F.col("edge_ingest_time").alias("received_at"), "reason")
    rows = parsed.where("reason IS NULL").select(
        *EDGE_KEY, *DEDUP_KEY, "edge_ingest_time", "topic", device_key(F.col("payload")).alias("key"),
        envelope_value(F.col("edge_ingest_time")).alias("value"), _stretch(window_ms).alias("stretch"),
    )
    arrived = F.col("here") | (F.col("before") >= _time() - window_ms) | (F.col("after") <= _time() + window_ms)
    # Parsed rows look small to the planner, which would send all arrivals through the driver.
    seen = arrivals(raw, window_ms).hint("merge")
    missing = rows.join(seen, [*DEDUP_KEY, "stretch"], "left").where(~F.coalesce(arrived, F.lit(False)))
    messages = missing.select(*EDGE_KEY, F.col("edge_ingest_time").alias("received_at"), "topic", "key", "value")
    return messages.dropDuplicates(EDGE_KEY), aside.dropDuplicates(EDGE_KEY)


def publish_gaps(logs: DataFrame, raw: DataFrame, out: str, window_ms: int = DEDUP_TTL_MS) -> dict[str, str]:
    """Publish what has not arrived under ``out``, each row once over all runs, and report unmatchable rows."""
    messages, aside = gaps(logs, raw, window_ms)
    paths = {"messages": os.path.join(out, "topics", "republished"), "set_aside": os.path.join(out, "tables", "edge_gaps.set_aside")}
    append_new(messages, paths["messages"], EDGE_KEY, "received_at")
    append_new(aside, paths["set_aside"], EDGE_KEY, "received_at")
    return paths
