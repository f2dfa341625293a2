"""Job runners write their tables and topics idempotently."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from telemetra.plans import on_tables, runners
from telemetra.sources.topics import read_messages, read_raw_topics
from telemetra.tables import table_path


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def count(spark, path):
    """Rows in a written table; a table that never received rows has none."""
    if not os.path.isdir(path) or not [n for n in os.listdir(path) if not n.startswith(("_", "."))]:
        return 0
    return spark.read.parquet(path).count()


def test_ingest_is_idempotent(spark, small, tmp_path):
    bus = read_messages(spark, table_path(small, "bus_messages"))
    paths = runners.run_ingest(bus, str(tmp_path))
    first = {k: count(spark, p) for k, p in paths.items()}
    runners.run_ingest(bus, str(tmp_path))
    assert {k: count(spark, p) for k, p in paths.items()} == first
    assert first[runners.KPI_TABLE] == on_tables.load_kpi(spark, small).count()
    assert first["quarantine"] == on_tables.ingest_quarantine(spark, small).count()
    loaded = sum(first[t] for t in (runners.ENV_TABLE, runners.SCALE_TABLE, runners.MACHINE_TABLE))
    assert loaded == on_tables.read_parsed_events_table(spark, small).count()


def test_parser_job_replay(spark, small, tmp_path):
    raw = read_raw_topics(read_messages(spark, table_path(small, "raw_messages")))
    paths = runners.run_parser_job(raw, str(tmp_path), batch_id=7)
    runners.run_parser_job(raw, str(tmp_path), batch_id=7)
    parsed = spark.read.parquet(paths["parsed"])
    assert parsed.count() == on_tables.parse_raw_topics(spark, small).count()
    assert spark.read.parquet(paths["dead_letters"]).count() == on_tables.parser_dead_letters(spark, small).count()


def test_latest_kpis_any_split(spark, small, tmp_path):
    bus = read_messages(spark, table_path(small, "bus_messages"))
    whole = runners.upsert_latest_kpis(bus, str(tmp_path / "one"))
    mid = F.lit("2026-03-15 00:00:00").cast("timestamp")
    first = bus.filter(F.col("timestamp") < mid)
    second = bus.filter(F.col("timestamp") >= mid)
    runners.upsert_latest_kpis(second, str(tmp_path / "two"))
    runners.upsert_latest_kpis(first, str(tmp_path / "two"))
    split = runners.upsert_latest_kpis(first, str(tmp_path / "two"))
    cols = ["tenant_id", "line_id", "kpi_type", "window_start", "value_num", "updates"]
    a = sorted(map(tuple, spark.read.parquet(whole).select(*cols).collect()), key=str)
    b = sorted(map(tuple, spark.read.parquet(split).select(*cols).collect()), key=str)
    assert a == b
    assert len(a) == on_tables.kpi_latest_upsert(spark, small).count()


def test_kpi_backfill_replaces_range(spark, small, tmp_path):
    bus = read_messages(spark, table_path(small, "bus_messages"))
    d1, d2 = dt.date(2026, 3, 10), dt.date(2026, 3, 12)
    path = runners.run_kpi_backfill(bus, str(tmp_path), d1, d2)
    runners.run_kpi_backfill(bus, str(tmp_path), d1, d2)
    rows = spark.read.parquet(path)
    assert rows.groupBy("tenant_id", "line_id", "kpi_type", "window_start").count().filter("count > 1").count() == 0
    expected = on_tables.kpi_backfill_recompute(spark, small, d1, d2).count()
    assert rows.count() == expected > 0
    runners.run_kpi_backfill(bus, str(tmp_path), dt.date(2026, 3, 20), dt.date(2026, 3, 20))
    assert spark.read.parquet(path).count() > expected


def test_kpi_backfill_empties_days_without_weighings(spark, small, tmp_path):
    bus = read_messages(spark, table_path(small, "bus_messages"))
    d1, d2 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    rows = spark.read.parquet(runners.run_kpi_backfill(bus, str(tmp_path), d1, d2))
    assert {r.day for r in rows.select("day").distinct().collect()} == {d1, d2}
    lost = ~F.col("value").contains('"edgeIngestTime":"2026-03-11') & ~F.col("value").contains('"edgeIngestTime": "2026-03-11')
    rows = spark.read.parquet(runners.run_kpi_backfill(bus.where(lost), str(tmp_path), d2, d2))
    assert {r.day for r in rows.select("day").distinct().collect()} == {d1}


def test_edge_backfill_counts_and_ties(spark, small, tmp_path):
    edge_path = table_path(small, "edge_logs")
    cutoff = "2026-03-15T00:00:00Z"
    paths = runners.run_edge_backfill(spark, edge_path, str(tmp_path), cutoff)
    msgs = spark.read.parquet(paths["messages"])
    counts = spark.read.parquet(paths["counts"])
    assert msgs.count() == counts.agg(F.sum("replayed_rows")).first()[0]
    tail = on_tables.backfill_range(spark, small, start=cutoff).count()
    assert msgs.count() + tail + spark.read.parquet(paths["unrouted"]).count() == on_tables.scan_edge_logs(
        spark, small).filter(F.col("received_at").isNotNull()).count()
