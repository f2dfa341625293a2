"""The continuous loader: bus records into the four serving tables, micro-batch by micro-batch.

Every table keeps a micro-batch's rows under its batch id.  If the loader stops between two tables, the
whole batch is repeated after the restart and replaces what it had stored, so no table misses or repeats
a record.  Records that cannot be read go to a quarantine table; errors of a write stop the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemetra.operators.route import env_rows, kpi_rows, machine_rows, route_events, scale_rows
from telemetra.plans.runners import ENV_TABLE, KPI_TABLE, MACHINE_TABLE, SCALE_TABLE, table_path
from telemetra.schemas import POSITION
from telemetra.settings import KPI_TOPIC, PARSED_TOPIC
from telemetra.sinks.tables import store_batch
from telemetra.sources.topics import read_kpi_events, read_parsed_events
from telemetra.streaming.runner import run_each_batch

QUARANTINE_TABLE = "quarantine.ingest"


def load_batch(messages: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of bus records in the tables under ``out``."""
    messages = messages.where(messages.topic.isin(PARSED_TOPIC, KPI_TOPIC)).persist()
    events, aside_events = read_parsed_events(messages)
    kpis, aside_kpis = read_kpi_events(messages)
    # Parsed once for the three sensor tables.
    routed = route_events(events).persist()
    quarantine = aside_events.unionByName(aside_kpis).select(*POSITION, "reason", "timestamp")
    try:
        for rows, table, time_col in (
            (env_rows(routed), ENV_TABLE, "edge_ingest_time"),
            (scale_rows(routed), SCALE_TABLE, "edge_ingest_time"),
            (machine_rows(routed), MACHINE_TABLE, "edge_ingest_time"),
            (kpi_rows(kpis), KPI_TABLE, "snapshot_time"),
            (quarantine, QUARANTINE_TABLE, "timestamp"),
        ):
            store_batch(rows, table_path(out, table), batch_id, time_col)
    finally:
        routed.unpersist()
        messages.unpersist()


def run_ingest_stream(messages: DataFrame, out: str, run_dir: str) -> None:
    """Load everything that the stream of bus records holds now, from where the last run stopped."""
    run_each_batch(messages, run_dir, lambda batch, batch_id: load_batch(batch, batch_id, out))
