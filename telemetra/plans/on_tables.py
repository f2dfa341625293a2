"""Every job and report, run over a folder of tables.

Each function takes a SparkSession and a folder holding ``edge_logs``,
``raw_messages`` and ``bus_messages`` (``<folder>/<name>.parquet``) and returns
the job's result as a DataFrame, computed over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.encode import canonical_json, dead_letter_json, kpi_json
from telemetra.functions.identity import kpi_message_key
from telemetra.operators import devices, reports, series
from telemetra.operators.dedup import DEDUP_KEY, RAW_ARRIVAL, dedup_ttl_in_parallel
from telemetra.operators.kpi import (
    assign_event_time,
    daily_kpis,
    drop_late,
    kpi_events_from,
    production_kpi,
    running_kpis,
    select_weighings,
    tumbling_window,
    watermark_effect,
    yield_kpi,
)
from telemetra.operators.parse import (
    decode_sensor_frames,
    parse_envelope,
    parse_raw_records,
    parse_uplink,
    select_metric_value,
    to_canonical,
)
from telemetra.operators.route import (
    ENV,
    KPI,
    MACHINE,
    SCALE,
    env_rows,
    kpi_rows,
    machine_rows,
    route_events,
    scale_rows,
)
from telemetra.plans import edge_follow, edge_gaps, edge_jobs, kpi_job, kpi_revisions, parser_job, replay, runners
from telemetra.schemas import CANONICAL_FIELDS, SHARED_SERVING_COLUMNS
from telemetra.settings import EPOCH_START, PARSED_TOPIC, RAW_TOPICS, new_run_dir
from telemetra.sinks.tables import append_new, stored_columns, stored_rows
from telemetra.sources import edge_logs as edge
from telemetra.sources.topics import read_kpi_events, read_messages, read_parsed_events, read_raw_topics
from telemetra.tables import stream_path, table_path

POSITION = ("topic", "partition", "offset")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_topics(read_messages(spark, table_path(folder, "raw_messages")))


def _bus(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "bus_messages"))


def _edge(spark: SparkSession, folder: str, start=None, cutoff=None) -> DataFrame:
    return edge.scan_edge_logs(spark, table_path(folder, "edge_logs"), start, cutoff)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_parsed_events(_bus(spark, folder))[0]


def _kpi_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_kpi_events(_bus(spark, folder))[0]


# --- edge logs -------------------------------------------------------------

def scan_edge_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _edge(spark, folder)


def backfill_range(spark: SparkSession, folder: str, start=None, cutoff=None) -> DataFrame:
    return edge.backfill_range(spark, table_path(folder, "edge_logs"), cutoff, start or edge.EPOCH_START)


def backfill_counts(spark: SparkSession, folder: str, start=None, cutoff=None) -> DataFrame:
    return edge.backfill_counts(backfill_range(spark, folder, start, cutoff))


def backfill_page_plan(spark: SparkSession, folder: str, start=None, cutoff=None, page_size: int = 1000) -> DataFrame:
    return edge.page_plan(backfill_range(spark, folder, start, cutoff), page_size)


def earliest_between(spark: SparkSession, folder: str, after=None, until=None, limit: int | None = 1000) -> DataFrame:
    return edge.earliest_between(_edge(spark, folder), after, until, limit)


def edge_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return edge.late_written_rows(_edge(spark, folder))


def extract_device_key(spark: SparkSession, folder: str) -> DataFrame:
    return edge.extract_device_key(_edge(spark, folder)).select("source_file", "id", "device_key")


def build_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return edge.build_envelope(_edge(spark, folder)).select("source_file", "id", "value")


def edge_backfill_publish(spark: SparkSession, folder: str, start=None, cutoff=None) -> DataFrame:
    """Replay edge history to its topics and return the messages, those without a topic too."""
    paths = runners.run_edge_backfill(spark, table_path(folder, "edge_logs"), new_run_dir(spark, "edge_backfill"), cutoff,
                                      start or EPOCH_START)
    columns = "key string, value string, source_file string, id bigint, received_at timestamp, topic string"
    written = [stored_columns(spark, paths[name], columns) for name in ("messages", "unrouted")]
    return written[0].unionByName(written[1]).select("topic", "key", "value", "source_file", "id", "received_at")


def publish_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Write every edge row's envelope to its topic under a fresh folder and read the records back."""
    from telemetra.sinks.messages import read_written, write_messages

    target = new_run_dir(spark, "publish_raw")
    unrouted = write_messages(edge.to_messages(_edge(spark, folder)), target, 0)
    # Rows without a topic have no destination; they are reported by file and id.
    unrouted.select("source_file", "id", "received_at").write.parquet(f"{target}-without-topic")
    return read_written(spark, target).select("topic", "key", "value")


def edge_catch_up_publish(spark: SparkSession, folder: str, start=None, cutoff=None) -> DataFrame:
    """Publish edge history up to ``cutoff`` (default: now), then what the files hold beyond it."""
    import datetime as dt


    out, logs = new_run_dir(spark, "edge_catch_up"), table_path(folder, "edge_logs")
    start = start or EPOCH_START
    edge_follow.publish_changes(spark, logs, out, start, cutoff or dt.datetime.now(dt.timezone.utc))
    edge_follow.publish_changes(spark, logs, out, start)
    return edge_follow.published(spark, out)


def edge_gap_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the edge rows that never reached the raw topics and return their messages."""
    paths = edge_gaps.publish_gaps(_edge(spark, folder), _raw(spark, folder), new_run_dir(spark, "edge_gaps"))
    columns = "source_file string, id bigint, received_at timestamp, topic string, key string, value string"
    return stored_columns(spark, paths["messages"], columns).drop("day")


def edge_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    events = edge_jobs.edge_canonical_events(_edge(spark, folder))
    kpis = daily_kpis(tumbling_window(select_weighings(events)))
    return kpis.withColumn("snapshot_time", F.current_timestamp())


def edge_to_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load edge history into new serving tables and return their common columns."""
    tables = runners.run_edge_to_serving(spark, table_path(folder, "edge_logs"), new_run_dir(spark, "edge_to_serving"))
    return _served(spark, tables, "source_file string, id bigint")


def _served(spark: SparkSession, tables: dict[str, str], key: str) -> DataFrame:
    """Rows of the three sensor tables, each with its table as ``target``."""
    kinds = {name: kind for name, _, kind in CANONICAL_FIELDS}
    schema = ", ".join([key, *[f"{c} {kinds[c]}" for c in SHARED_SERVING_COLUMNS]])
    targets = {ENV: runners.ENV_TABLE, SCALE: runners.SCALE_TABLE, MACHINE: runners.MACHINE_TABLE}
    rows = [stored_columns(spark, tables[table], schema).select(F.lit(target).alias("target"), "*") for target, table in targets.items()]
    return reduce(DataFrame.unionByName, rows)


# --- raw topics and the parser ---------------------------------------------

def read_raw_topics_table(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder)


def merge_raw_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The three raw topics each read as its own stream, united, run over everything landed."""
    from telemetra.sources.topics import merge_raw_streams as merge
    from telemetra.sources.topics import read_message_stream
    from telemetra.streaming.runner import run_to_parquet

    streams = [read_raw_topics(read_message_stream(spark, stream_path(folder, "raw_messages")), (t,)) for t in RAW_TOPICS]
    return spark.read.parquet(run_to_parquet(merge(*streams), new_run_dir(spark, "merge_raw_streams")))


def parse_envelope_table(spark: SparkSession, folder: str) -> DataFrame:
    return parse_envelope(_raw(spark, folder)).select(
        *POSITION, "edge_ingest_time", "tenant_id", "line_id", "process", "device_type", "metric", "payload",
        "parse_error",
    )


def parse_uplink_table(spark: SparkSession, folder: str) -> DataFrame:
    return parse_uplink(parse_envelope(_raw(spark, folder))).select(
        *POSITION, "event_time", "dev_eui", "device_name", "f_cnt", "data", "value_num", "parse_error"
    )


def decode_sensor_frames_table(spark: SparkSession, folder: str) -> DataFrame:
    df = decode_sensor_frames(parse_uplink(parse_envelope(_raw(spark, folder))))
    return df.select(*POSITION, "battery_mv", "battery_status", "temperature", "humidity")


def select_metric_value_table(spark: SparkSession, folder: str) -> DataFrame:
    df = select_metric_value(decode_sensor_frames(parse_uplink(parse_envelope(_raw(spark, folder)))))
    return df.filter(F.col("parse_error").isNull()).select(*POSITION, "metric", "value_num")


def split_valid(spark: SparkSession, folder: str) -> DataFrame:
    return parse_raw_records(_raw(spark, folder)).select(*POSITION, "outcome", "detail")


def to_canonical_table(spark: SparkSession, folder: str) -> DataFrame:
    return to_canonical(parse_raw_records(_raw(spark, folder)), POSITION)


def assign_event_time_table(spark: SparkSession, folder: str) -> DataFrame:
    raw = assign_event_time(parse_envelope(_raw(spark, folder)))
    bus = _bus(spark, folder).filter(F.col("topic") == PARSED_TOPIC)
    events, aside = read_parsed_events(bus)
    canon = events.select(*POSITION, "timestamp", "edge_ingest_time").unionByName(
        aside.select(*POSITION, "timestamp", F.lit(None).cast("timestamp").alias("edge_ingest_time"))
    )
    cols = [*POSITION, "record_time", "from_broker"]
    return raw.select(*cols).unionByName(assign_event_time(canon).select(*cols))


def _dedup_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup decisions for the records that parsed, with their key and time."""
    processed = parser_job.parse_raw(_raw(spark, folder), carry=())
    return processed.filter(F.col("kept").isNotNull())


def dedup_ttl_table(spark: SparkSession, folder: str) -> DataFrame:
    return _dedup_decisions(spark, folder).select(*POSITION, "kept")


def dedup_hot_key_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup decisions with every key taken for a very large one, to compare with ``dedup_ttl_table``."""
    parsed = parse_uplink(parse_envelope(_raw(spark, folder))).where("parse_error IS NULL")
    return dedup_ttl_in_parallel(parsed.select(*RAW_ARRIVAL, *DEDUP_KEY, "edge_ingest_time")).select(*POSITION, "kept")


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Publish readings that failed only for want of a zone; return what became of every failed record."""
    outcomes = runners.reliable(replay.replayed(_raw(spark, folder)))
    replay.publish_recovered(outcomes, new_run_dir(spark, "replay"))
    return outcomes.drop("key")


def dedup_audit_by_device(spark: SparkSession, folder: str) -> DataFrame:
    decided = _dedup_decisions(spark, folder).filter(
        F.col("dev_eui").isNotNull() & F.col("f_cnt").isNotNull() & F.col("edge_ingest_time").isNotNull()
    )
    return reports.dedup_audit(decided)


def _parser_run(spark: SparkSession, folder: str) -> DataFrame:
    """All parsed records of one run of the parser job, which publishes its events and dead letters."""
    processed = runners.reliable(parser_job.parse_raw(_raw(spark, folder), carry=("key", "value")))
    runners.publish_parsed(processed, new_run_dir(spark, "parser_job"))
    return processed


def parse_raw_topics(spark: SparkSession, folder: str) -> DataFrame:
    return parser_job.canonical_events(_parser_run(spark, folder))


def parser_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return parser_job.dead_letters(_parser_run(spark, folder))


def publish_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    processed = parser_job.parse_raw(_raw(spark, folder), carry=("key", "value"))
    letters = parser_job.dead_letters(processed, keep=(*POSITION, "key"))
    return letters.select(*POSITION, "key", dead_letter_json().alias("value"))


def parse_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    processed = parser_job.outcome_of(parser_job.parse_raw(_raw(spark, folder), carry=()))
    return reports.outcome_summary(assign_event_time(processed))


def raw_topics_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw topics into new serving tables and return their common columns."""
    tables = runners.run_raw_to_serving(_raw(spark, folder), new_run_dir(spark, "raw_to_serving"))
    return _served(spark, tables, "topic string, partition int, offset bigint")


def raw_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    processed = parser_job.parse_raw(_raw(spark, folder), carry=())
    events = parser_job.canonical_events(processed, keep=RAW_ARRIVAL)
    kept = kpi_job.kept_weighings(events, order=RAW_ARRIVAL)
    return daily_kpis(kept)


# --- the bus: parsed events and KPI events ---------------------------------

def read_parsed_events_table(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder)


def read_kpi_events_table(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi_events(spark, folder)


def select_weighings_table(spark: SparkSession, folder: str) -> DataFrame:
    return select_weighings(_events(spark, folder)).select(
        *POSITION, "kpi_type", "tenant_id", "line_id", "value_num", "record_time"
    )


def tumbling_window_table(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_window(select_weighings(_events(spark, folder))).select(*POSITION, "window_start", "window_end")


def drop_late_table(spark: SparkSession, folder: str) -> DataFrame:
    marked = drop_late(tumbling_window(select_weighings(_events(spark, folder))))
    return marked.select(*POSITION, "kpi_type", "kept")


def production_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    return production_kpi(tumbling_window(select_weighings(_events(spark, folder))))


def yield_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    return yield_kpi(tumbling_window(select_weighings(_events(spark, folder))))


def to_kpi_events_table(spark: SparkSession, folder: str, snapshot_time=None) -> DataFrame:
    w = tumbling_window(select_weighings(_events(spark, folder)))
    stamp = F.lit(snapshot_time).cast("timestamp") if snapshot_time is not None else None
    return kpi_events_from(production_kpi(w), yield_kpi(w), stamp)


def running_kpis_table(spark: SparkSession, folder: str) -> DataFrame:
    kept = kpi_job.kept_weighings(_events(spark, folder))
    run = running_kpis(kept)
    return run.select(*POSITION, "kpi_type", "tenant_id", "line_id", "window_start",
                      F.col("value_num_running").alias("value_num"))


def daily_kpi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the KPI job, which publishes its values and sets unreadable records aside; return the values."""
    kpis = spark.read.parquet(runners.run_kpi_job(_bus(spark, folder), new_run_dir(spark, "kpi_job"))["kpis"])
    return kpis.select("tenant_id", "line_id", "kpi_type", "kpi_key", "window_start", "window_end", "value_num",
                       "value_text", "value_bool", "snapshot_time")


def kpi_revisions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bus by the day of arrival; return every revision of a daily KPI."""
    path = new_run_dir(spark, "kpi_revisions")
    kpi_revisions.merge_batches(_events(spark, folder), path)
    return kpi_revisions.revisions(spark, path)


def kpi_stream_vs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What one watermark for all lines would count differently from the exact daily KPIs."""
    return watermark_effect(tumbling_window(select_weighings(_events(spark, folder))))


def daily_kpi_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live KPI job on the bus read as a stream; return the last value of every window."""
    from telemetra.sources.topics import read_message_stream
    from telemetra.streaming.live_kpis import live_values, run_live_kpis

    run = new_run_dir(spark, "daily_kpi_stream")
    run_live_kpis(read_message_stream(spark, stream_path(folder, "bus_messages")), run)
    return live_values(spark, run)


def kpi_backfill_recompute(spark: SparkSession, folder: str, from_day=None, to_day=None) -> DataFrame:
    """Recompute the KPIs of a range of days in a new serving table and return what it holds."""
    path = runners.run_kpi_backfill(_bus(spark, folder), new_run_dir(spark, "kpi_backfill"), from_day, to_day)
    columns = "tenant_id string, line_id string, kpi_type string, kpi_key string, window_start timestamp, window_end timestamp, value_num double"
    return stored_columns(spark, path, columns)


def late_weighings_report(spark: SparkSession, folder: str) -> DataFrame:
    marked = drop_late(tumbling_window(select_weighings(_events(spark, folder))))
    return reports.late_weighings(marked)


def route_events_table(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus(spark, folder)
    sensor = route_events(read_parsed_events(bus)[0]).select(*POSITION, "target")
    kpi = read_kpi_events(bus)[0].select(*POSITION, F.lit("kpi").alias("target"))
    return sensor.unionByName(kpi)


def _loaded(rows: DataFrame, name: str, time_col: str) -> DataFrame:
    """The rows of a serving table after ``rows`` were loaded into a new one."""
    path = new_run_dir(rows.sparkSession, name)
    append_new(rows, path, POSITION, time_col)
    return stored_rows(path, rows)


def load_env(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(env_rows(route_events(_events(spark, folder))), "load_env", "edge_ingest_time")


def load_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(scale_rows(route_events(_events(spark, folder))), "load_scale", "edge_ingest_time")


def load_machine(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(machine_rows(route_events(_events(spark, folder))), "load_machine", "edge_ingest_time")


def load_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(kpi_rows(_kpi_events(spark, folder)), "load_kpi", "snapshot_time")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bus into new serving tables; return the records that could not be loaded."""
    bus = _bus(spark, folder)
    tables = runners.run_ingest(bus, new_run_dir(spark, "ingest"))
    return stored_rows(tables["quarantine"], read_parsed_events(bus)[1].select(*POSITION, "reason"))


def ingest_serving_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the bus as a stream into new serving tables; return what the four tables hold."""
    from telemetra.sources.topics import read_message_stream
    from telemetra.streaming.ingest import run_ingest_stream

    out = new_run_dir(spark, "ingest_stream")
    run_ingest_stream(read_message_stream(spark, stream_path(folder, "bus_messages")), out, out)
    return loaded_values(spark, folder, out)


def loaded_values(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The value that each record of the bus has in the serving tables under ``out``."""
    routed, kpis = route_events(_events(spark, folder)), _kpi_events(spark, folder)
    stored = lambda table, like: stored_rows(runners.table_path(out, table), like)
    tables = (
        (ENV, stored(runners.ENV_TABLE, env_rows(routed)), "edge_ingest_time", F.lit(None).cast("double")),
        (SCALE, stored(runners.SCALE_TABLE, scale_rows(routed)), "edge_ingest_time", F.col("weight")),
        (MACHINE, stored(runners.MACHINE_TABLE, machine_rows(routed)), "edge_ingest_time", F.col("value")),
        (KPI, stored(runners.KPI_TABLE, kpi_rows(kpis)), "snapshot_time", F.col("value_num")),
    )
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(target).alias("target"), *POSITION, F.col(time).alias("recorded_at"), "tenant_id", "line_id", value.alias("value"))
        for target, rows, time, value in tables
    ])


def kpi_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all KPI updates into a new table of latest values and return its rows."""
    bus = _bus(spark, folder)
    table = runners.upsert_latest_kpis(bus, new_run_dir(spark, "kpi_latest"))
    return stored_rows(table, reports.latest_kpis(read_kpi_events(bus)[0]))


def kpi_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus(spark, folder)
    published = reports.latest_kpis(read_kpi_events(bus)[0])
    computed = kpi_job.backfill_daily_kpis(read_parsed_events(bus)[0])
    return reports.reconcile(published, computed)


def publish_parsed_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select(*POSITION, "key", canonical_json().alias("value"))


def publish_kpi_events(spark: SparkSession, folder: str) -> DataFrame:
    ev = _kpi_events(spark, folder)
    return ev.select(*POSITION, kpi_message_key(F.col("tenant_id"), F.col("line_id")).alias("key"),
                     kpi_json().alias("value"))


def source_id_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_catalog(_events(spark, folder))


def device_battery_latest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.battery_latest(_events(spark, folder))


def bus_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redeliveries(read_messages(spark, table_path(folder, "raw_messages")), _bus(spark, folder))


def approx_distinct_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_devices_daily(assign_event_time(_events(spark, folder)))


def approx_unit_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unit_weight_quantiles(tumbling_window(select_weighings(_events(spark, folder))))


def readings_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return series.hourly_readings(_events(spark, folder))


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    found = series.reading_outliers(_events(spark, folder))
    return found.select(*POSITION, "source_id", "value_num", "median", "mad", "score")


def line_run_periods(spark: SparkSession, folder: str) -> DataFrame:
    return series.line_runs(_events(spark, folder))


def weighing_process_context(spark: SparkSession, folder: str) -> DataFrame:
    return series.weighing_context(_events(spark, folder))


def repair_routing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return series.repaired_routing(_events(spark, folder))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    return devices.device_history(_events(spark, folder))


def scale_calibration_check(spark: SparkSession, folder: str) -> DataFrame:
    columns = (*devices.SCALE_GROUP, "dev_eui", "weighings", "peer_weighings", "own_median", "peer_median")
    return devices.scale_medians(_events(spark, folder)).select(*columns)


def uplink_loss_daily(spark: SparkSession, folder: str) -> DataFrame:
    return devices.uplink_losses(parse_uplink(parse_envelope(_raw(spark, folder))))


# --- streaming forms ---------------------------------------------------------

def dedup_ttl_stream(spark: SparkSession, folder: str) -> DataFrame:
    from telemetra.sources.topics import read_message_stream
    from telemetra.streaming.jobs import dedup_decisions_stream

    out = dedup_decisions_stream(read_message_stream(spark, stream_path(folder, "raw_messages")),
                                 new_run_dir(spark, "dedup_ttl_stream"))
    return spark.read.parquet(out)


def running_kpis_stream(spark: SparkSession, folder: str) -> DataFrame:
    from telemetra.sources.topics import read_message_stream
    from telemetra.streaming.jobs import kpi_updates_stream, last_values

    updates = kpi_updates_stream(read_message_stream(spark, stream_path(folder, "bus_messages")),
                                 new_run_dir(spark, "running_kpis_stream"))
    return last_values(spark, updates)


def tail_edge_logs(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Follow the log files, which may grow, with the position reached in each as checkpoint."""
    from telemetra.sources.growing_logs import follow_edge_logs
    from telemetra.streaming.runner import run_to_parquet

    stream = follow_edge_logs(spark, table_path(folder, "edge_logs"), start or EPOCH_START)
    return spark.read.parquet(run_to_parquet(stream, new_run_dir(spark, "tail_edge_logs")))


def edge_realtime_publish(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Publish the rows of growing log files to their topics and read the messages back."""
    import os

    from telemetra.sinks.messages import read_written
    from telemetra.sources.growing_logs import follow_edge_logs
    from telemetra.streaming.jobs import publish_log_stream

    run = new_run_dir(spark, "edge_realtime_publish")
    target = os.path.join(run, "topics")
    publish_log_stream(follow_edge_logs(spark, table_path(folder, "edge_logs"), start or EPOCH_START), target, run)
    return read_written(spark, target).select("topic", "key", "value", "source_file", "id", "received_at")
