"""Streaming forms of the parser, KPI and edge jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.encode import canonical_json, dead_letter_json, kpi_json
from telemetra.functions.identity import kpi_message_key
from telemetra.functions.times import parse_instant
from telemetra.operators.kpi import (
    kpi_value,
    closing_aggregates,
    kpis_of,
    select_weighings,
    to_kpi_events,
    tumbling_window,
    window_aggregates,
)
from telemetra.operators.dedup import DEDUP_KEY, RAW_ARRIVAL
from telemetra.operators.parse import classify, parse_envelope, parse_records_after_envelope
from telemetra.plans import parser_job
from telemetra.schemas import EDGE_LOG_COLUMNS
from telemetra.settings import DLQ_TOPIC, KPI_TOPIC, PARSED_TOPIC, EPOCH_START
from telemetra.sinks.messages import batch_folder, write_messages
from telemetra.sources import edge_logs as edge
from telemetra.sources.topics import ANY_AGE, read_parsed_events, read_raw_topics
from telemetra.streaming.dedup_stream import dedup_stream
from telemetra.streaming.runner import run_each_batch, run_to_parquet

POSITION = ("topic", "partition", "offset")


def parsed_stream(raw_messages: DataFrame) -> DataFrame:
    """Raw topic records parsed and classified, narrowed to what dedup and the outputs need."""
    parsed = classify(parse_records_after_envelope(parse_envelope(read_raw_topics(raw_messages))))
    cols = list(dict.fromkeys([*parser_job.RAW_POSITION, "timestamp", "key", "value", *parser_job.PARSED_COLUMNS]))
    return parsed.select(*cols)


def dedup_decisions_stream(raw_messages: DataFrame, run_dir: str, evict_after_ms: int | None = None) -> str:
    """Run the streaming dedup; the output folder holds (topic, partition, offset, kept)."""
    # The processor gets whole rows, so they hold no more than the decision needs.
    needed = parsed_stream(raw_messages).select(*RAW_ARRIVAL, *DEDUP_KEY, "edge_ingest_time", "parse_error")
    decided = dedup_stream(needed, evict_after_ms=evict_after_ms)
    return run_to_parquet(decided.select(*POSITION, "kept"), run_dir)


def run_parser_stream(raw_messages: DataFrame, out: str, run_dir: str) -> None:
    """The parser job on a stream: canonical events and dead letters published per micro-batch."""
    parsed = parsed_stream(raw_messages)
    decided = dedup_stream(parsed).unionByName(
        parsed.filter(F.col("parse_error").isNotNull()).withColumn("kept", F.lit(None).cast("boolean"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        events = parser_job.canonical_events(batch, keep=(*POSITION, "key"))
        write_messages(events.select(F.lit(PARSED_TOPIC).alias("topic"), "key", canonical_json().alias("value")),
                       os.path.join(out, "topics", PARSED_TOPIC), batch_id)
        letters = parser_job.dead_letters(batch, keep=(*POSITION, "key"))
        write_messages(letters.select(F.lit(DLQ_TOPIC).alias("topic"), "key", dead_letter_json().alias("value")),
                       os.path.join(out, "topics", DLQ_TOPIC), batch_id)

    run_each_batch(decided, run_dir, publish)


def kpi_updates_stream(bus_messages: DataFrame, run_dir: str, late_grace: str | None = None) -> str:
    """Day-to-date KPIs per window emitted in update mode; each micro-batch's updates kept under its id.

    With ``late_grace`` (e.g. "2 minutes") a watermark on stream time drops late
    weighings and lets closed windows leave state; without it every weighing
    counts, as backfills need.
    """
    events, _ = read_parsed_events(bus_messages)
    weighings = select_weighings(events)
    windows = closing_aggregates(weighings, late_grace) if late_grace else window_aggregates(tumbling_window(weighings))
    agg = windows.select(
        "tenant_id", "line_id", "kpi_type", "window_start", "window_end",
        kpi_value(F.col("kpi_type"), F.col("total"), F.col("ok"), F.col("n")).alias("value_num"),
    )
    updates = os.path.join(run_dir, "updates")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(batch_folder(updates, batch_id))

    run_each_batch(agg, run_dir, keep, output_mode="update")
    return updates


def last_values(spark: SparkSession, updates: str) -> DataFrame:
    """The last emitted value of every KPI window."""
    rows = spark.read.parquet(updates)
    last = F.max(F.struct("batch_id", "window_end", "value_num"))
    key = ("tenant_id", "line_id", "kpi_type", "window_start")
    return rows.groupBy(*key).agg(last.alias("_l")).select(*key, "_l.window_end", "_l.value_num")


def run_kpi_stream(bus_messages: DataFrame, out: str, run_dir: str, grace: str = "2 minutes") -> None:
    """The live KPI job on a stream: updates published to kpi.event keyed tenant|line as windows change."""
    events, _ = read_parsed_events(bus_messages)
    kpis = kpis_of(closing_aggregates(select_weighings(events), grace))

    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = to_kpi_events(batch).select(
            F.lit(KPI_TOPIC).alias("topic"), kpi_message_key(F.col("tenant_id"), F.col("line_id")).alias("key"),
            kpi_json().alias("value"),
        )
        write_messages(msgs, os.path.join(out, "topics", KPI_TOPIC), batch_id)

    run_each_batch(kpis, run_dir, publish, output_mode="update")


def edge_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None, start=EPOCH_START,
                    max_files: int | None = None) -> DataFrame:
    """Edge log rows landing as files in ``folder``, with received_at > start.

    The file source's checkpoint records which files were read, so after a
    restart no file is read twice or skipped; rows that reach a file late arrive
    in a new file and are read when it lands.
    """
    reader = spark.readStream.schema(edge.EDGE_FILE_SCHEMA).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(folder).withColumn("received_at", parse_instant(F.col("received_at"), lenient=True))
    return edge.restrict_range(rows.select(*EDGE_LOG_COLUMNS), start, None)


def run_realtime_publish(spark: SparkSession, folder: str, target: str, run_dir: str, start=EPOCH_START,
                         file_glob: str | None = None) -> None:
    """Publish edge rows newer than ``start`` to their topics, micro-batch by micro-batch."""
    publish_log_stream(edge_log_stream(spark, folder, file_glob, start), target, run_dir)


def publish_log_stream(logs: DataFrame, target: str, run_dir: str) -> None:
    """Publish every row of a stream of edge logs to its topic; a repeated micro-batch replaces its messages."""
    msgs = edge.to_messages(logs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch, target, batch_id, drop_unrouted=False)

    run_each_batch(msgs, run_dir, publish)
