"""The jobs with their outputs: topics and serving tables written under one folder.

Layout under ``out``: ``topics/<topic name>/batch=<id>/`` for messages and
``tables/<schema.table>/day=<date>/`` for serving tables.  Every runner can be
rerun with the same input and batch id without adding rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.encode import canonical_json, dead_letter_json, kpi_json
from telemetra.functions.identity import kpi_message_key
from telemetra.functions.times import utc_date
from telemetra.operators.reports import latest_kpis
from telemetra.operators.route import env_rows, kpi_rows, machine_rows, route_events, scale_rows
from telemetra.plans import edge_jobs, kpi_job, parser_job
from telemetra.settings import DLQ_TOPIC, KPI_TOPIC, PARSED_TOPIC
from telemetra.sinks.messages import batch_folder, write_messages
from telemetra.sinks.tables import append_new, clear_days, replace_days, table_exists
from telemetra.sources import edge_logs as edge
from telemetra.sources.topics import read_kpi_events, read_parsed_events

POSITION = ("topic", "partition", "offset")
ENV_TABLE, SCALE_TABLE, MACHINE_TABLE, KPI_TABLE = "raw.sensor_env", "raw.sensor_scale", "raw.machine", "derived.kpi"
KPI_LATEST_TABLE = "derived.kpi_latest"


def topic_path(out: str, topic: str) -> str:
    return os.path.join(out, "topics", topic)


def table_path(out: str, table: str) -> str:
    return os.path.join(out, "tables", table)


def reliable(df: DataFrame) -> DataFrame:
    """Cut the lineage by checkpointing to the session's checkpoint folder."""
    from telemetra.settings import state_root

    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_parser_job(raw: DataFrame, out: str, batch_id: int | str = 0) -> dict[str, str]:
    """Parse, dedup and validate raw records; publish canonical events and dead letters.

    Canonical events go to sensor.parsed keyed by the input key; dead letters go
    to sensor.parse.dlq with the input key and every field written.
    """
    return publish_parsed(reliable(parser_job.parse_raw(raw, carry=("key", "value"))), out, batch_id)


def publish_parsed(processed: DataFrame, out: str, batch_id: int | str = 0) -> dict[str, str]:
    """Publish the canonical events and dead letters among parsed records."""
    events = parser_job.canonical_events(processed, keep=(*POSITION, "key"))
    parsed_msgs = events.select(F.lit(PARSED_TOPIC).alias("topic"), "key", canonical_json().alias("value"),
                                F.col("topic").alias("source_topic"), "partition", "offset")
    letters = parser_job.dead_letters(processed, keep=(*POSITION, "key"))
    dlq_msgs = letters.select(F.lit(DLQ_TOPIC).alias("topic"), "key", dead_letter_json().alias("value"),
                              F.col("topic").alias("source_topic"), "partition", "offset")
    write_messages(parsed_msgs, topic_path(out, PARSED_TOPIC), batch_id)
    write_messages(dlq_msgs, topic_path(out, DLQ_TOPIC), batch_id)
    return {"parsed": topic_path(out, PARSED_TOPIC), "dead_letters": topic_path(out, DLQ_TOPIC)}


def run_kpi_job(bus: DataFrame, out: str, batch_id: int | str = 0) -> dict[str, str]:
    """Daily KPIs with late dropping, published to kpi.event keyed tenant|line; set-aside records kept."""
    events, aside = read_parsed_events(bus)
    # What is published is also kept as a table, so that all readers see the same snapshot times.
    kpis = reliable(kpi_job.live_daily_kpis(events))
    daily = table_path(out, "derived.kpi_live")
    kpis.write.mode("overwrite").parquet(batch_folder(daily, batch_id))
    msgs = kpis.select(F.lit(KPI_TOPIC).alias("topic"), kpi_message_key(F.col("tenant_id"), F.col("line_id")).alias("key"),
                       kpi_json().alias("value"))
    write_messages(msgs, topic_path(out, KPI_TOPIC), batch_id)
    aside_path = table_path(out, "quarantine.sensor_parsed")
    append_new(aside, aside_path, POSITION, "timestamp")
    return {"kpi_events": topic_path(out, KPI_TOPIC), "set_aside": aside_path, "kpis": daily}


def run_ingest(bus: DataFrame, out: str) -> dict[str, str]:
    """Load sensor.parsed and kpi.event into the four serving tables; quarantine unreadable records.

    Loads are idempotent by message position; a sink error fails the job so the
    batch is retried, never skipped.
    """
    events, aside_events = read_parsed_events(bus)
    kpis, aside_kpis = read_kpi_events(bus)
    # Three tables are loaded from these events, and each load reads them twice.
    routed = reliable(route_events(events))
    paths = {name: table_path(out, name) for name in (ENV_TABLE, SCALE_TABLE, MACHINE_TABLE, KPI_TABLE)}
    append_new(env_rows(routed), paths[ENV_TABLE], POSITION, "edge_ingest_time")
    append_new(scale_rows(routed), paths[SCALE_TABLE], POSITION, "edge_ingest_time")
    append_new(machine_rows(routed), paths[MACHINE_TABLE], POSITION, "edge_ingest_time")
    append_new(kpi_rows(kpis), paths[KPI_TABLE], POSITION, "snapshot_time")
    quarantine = aside_events.unionByName(aside_kpis).select(*POSITION, "reason", "timestamp")
    paths["quarantine"] = table_path(out, "quarantine.ingest")
    append_new(quarantine, paths["quarantine"], POSITION, "timestamp")
    return paths


def run_kpi_backfill(bus: DataFrame, out: str, from_day: dt.date | None = None, to_day: dt.date | None = None) -> str:
    """Recompute KPIs for [from_day, to_day] and replace those days in the KPI table.

    A day of the range that has lost all its weighings is emptied; a missing bound is open.
    """
    spark = bus.sparkSession
    events, _ = read_parsed_events(bus)
    kpis = kpi_job.backfill_daily_kpis(events, from_day, to_day).withColumn("snapshot_time", F.current_timestamp())
    kpis = reliable(kpis)
    path = table_path(out, "derived.kpi_daily")
    replace_days(kpis, path, "window_start")
    if table_exists(spark, path):
        gone = spark.read.parquet(path).select("day").distinct()
        gone = gone.where(F.col("day") >= F.lit(from_day)) if from_day else gone
        gone = gone.where(F.col("day") <= F.lit(to_day)) if to_day else gone
        clear_days(spark, path, gone.join(kpis.select(utc_date(F.col("window_start")).alias("day")), "day", "left_anti"))
    return path


def upsert_latest_kpis(bus: DataFrame, out: str) -> str:
    """Merge KPI updates into a table holding the latest value per tenant, line, KPI type and window.

    Updates are first appended to the derived.kpi log by position (idempotent);
    the latest row of every window touched is then recomputed from the log and
    its days replaced, so any batch split or replay gives the same table.
    """
    spark = bus.sparkSession
    kpis, _ = read_kpi_events(bus)
    log = table_path(out, "derived.kpi_updates")
    append_new(kpi_rows(kpis, keep=(*POSITION, "timestamp")), log, POSITION, "snapshot_time")
    if not table_exists(spark, log):
        return table_path(out, KPI_LATEST_TABLE)
    touched = kpis.filter(F.col("window_start").isNotNull()).select(
        F.col("window_start").alias("_ws")).distinct()
    history = spark.read.parquet(log).drop("day").join(touched, F.col("window_start") == F.col("_ws"), "left_semi")
    latest = reliable(latest_kpis(history))
    path = table_path(out, KPI_LATEST_TABLE)
    replace_days(latest, path, "window_start")
    return path


def run_edge_backfill(spark: SparkSession, edge_path: str, out: str, cutoff, start=edge.EPOCH_START,
                      batch_id: int | str = 0) -> dict[str, str]:
    """Replay edge history with start < received_at <= cutoff to the raw topics.

    Writes keyed envelope messages by topic, the replay count per file, and the
    cutoff reached per file, from which the realtime tail continues.
    """
    rows = reliable(edge.backfill_range(spark, edge_path, cutoff, start))
    msgs = edge.to_messages(rows)
    unrouted = write_messages(msgs, os.path.join(out, "topics"), batch_id)
    counts = edge.backfill_counts(rows)
    progress = rows.groupBy("source_file").agg(F.max("received_at").alias("reached"))
    paths = {"messages": os.path.join(out, "topics"), "counts": table_path(out, "backfill.counts"),
             "progress": table_path(out, "backfill.progress"), "unrouted": table_path(out, "backfill.unrouted")}
    counts.write.mode("overwrite").parquet(os.path.join(paths["counts"], f"batch={batch_id}"))
    progress.write.mode("overwrite").parquet(os.path.join(paths["progress"], f"batch={batch_id}"))
    unrouted.write.mode("overwrite").parquet(
        os.path.join(paths["unrouted"], f"batch={batch_id}"))
    return paths


def _write_serving(events: DataFrame, out: str, key) -> dict[str, str]:
    routed = route_events(events)
    paths = {name: table_path(out, name) for name in (ENV_TABLE, SCALE_TABLE, MACHINE_TABLE)}
    append_new(env_rows(routed, keep=key), paths[ENV_TABLE], key, "edge_ingest_time")
    append_new(scale_rows(routed, keep=key), paths[SCALE_TABLE], key, "edge_ingest_time")
    append_new(machine_rows(routed, keep=key), paths[MACHINE_TABLE], key, "edge_ingest_time")
    return paths


def run_raw_to_serving(raw: DataFrame, out: str) -> dict[str, str]:
    """Parse, dedup and validate raw records into the three raw serving tables, dead letters beside them."""
    processed = reliable(parser_job.parse_raw(raw, carry=("key", "value")))
    paths = _write_serving(parser_job.canonical_events(processed), out, POSITION)
    letters = parser_job.dead_letters(processed, keep=(*POSITION, "timestamp"))
    paths["dead_letters"] = table_path(out, "raw.dead_letters")
    # Stored under the day of the record, so a rerun on another day finds them.
    append_new(letters, paths["dead_letters"], POSITION, "timestamp")
    return paths


def run_edge_to_serving(spark: SparkSession, edge_path: str, out: str) -> dict[str, str]:
    """Load edge history into the raw serving tables via parse, dedup and validation."""
    logs = edge.scan_edge_logs(spark, edge_path)
    processed = reliable(edge_jobs.edge_processed(logs, carry=("topic", "payload")))
    events = parser_job.canonical_events(processed, keep=("source_file", "id"))
    # Edge rows are named by (source_file, id); exact repeats share it and are one row when loaded.
    paths = _write_serving(events, out, ("source_file", "id"))
    letters = processed.filter((F.col("outcome") != "VALID") & F.coalesce(F.col("kept"), F.lit(True))).select(
        "source_file", "id", "edge_ingest_time", F.col("outcome").alias("reason"), "detail", F.current_timestamp().alias("occurred_at"))
    paths["dead_letters"] = table_path(out, "raw.dead_letters")
    append_new(letters, paths["dead_letters"], ("source_file", "id"), "edge_ingest_time")
    return paths


