"""Jobs over the bus and edge tables agree with independent DuckDB SQL."""

import pytest

from telemetra.plans import on_tables
from telemetra.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (on_tables.production_kpi_table, ref.PRODUCTION_PER_DAY, 1e-9),
    (on_tables.yield_kpi_table, ref.YIELD_PER_DAY, 1e-12),
    (on_tables.select_weighings_table, ref.WEIGHINGS, 1e-12),
    (on_tables.drop_late_table, ref.LATE_MARKS, 0),
    (lambda s, f: on_tables.daily_kpi_job(s, f).drop("snapshot_time"), ref.LIVE_DAILY_KPIS, 1e-9),
    (on_tables.late_weighings_report, ref.LATE_WEIGHINGS, 1e-9),
    (on_tables.running_kpis_table, ref.RUNNING_KPIS, 1e-9),
    (on_tables.source_id_catalog, ref.SOURCE_CATALOG, 0),
    (on_tables.device_battery_latest, ref.BATTERY_LATEST, 0),
    (on_tables.bus_redelivery_report, ref.REDELIVERIES, 0),
    (on_tables.load_kpi, ref.KPI_ROWS, 0),
    (on_tables.kpi_latest_upsert, ref.LATEST_KPIS, 0),
    (on_tables.backfill_counts, ref.REPLAY_COUNTS, 0),
    (on_tables.extract_device_key, ref.DEVICE_KEYS, 0),
]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[1][:0] + str(i) for i, c in enumerate(CASES)])
def test_matches_reference(spark, folder, job, sql, tol):
    actual = job(spark, folder).toPandas()
    expected = duckdb_result(folder, sql)
    assert_same_rows(actual, expected, rel=max(tol, 1e-12), abs_=max(tol, 1e-12))


RAW_CASES = [
    (on_tables.split_valid, ref.RAW_OUTCOMES),
    (on_tables.decode_sensor_frames_table, ref.RAW_FRAMES),
    (on_tables.dedup_ttl_table, ref.DEDUP_DECISIONS),
    (on_tables.parse_raw_topics, ref.PARSER_CANONICAL_EVENTS),
    (lambda s, f: on_tables.parser_dead_letters(s, f).drop("occurred_at"), ref.PARSER_DEAD_LETTERS),
]


@pytest.mark.parametrize("job,sql", RAW_CASES, ids=[str(i) for i in range(len(RAW_CASES))])
def test_parser_matches_reference(spark, folder, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duckdb_result(folder, sql)
    assert_same_rows(actual, expected, rel=1e-12, abs_=1e-12)


MORE_CASES = [
    (on_tables.parse_envelope_table, ref.RAW_ENVELOPES),
    (on_tables.parse_uplink_table, ref.RAW_UPLINKS),
    (on_tables.select_metric_value_table, ref.METRIC_VALUES),
    (on_tables.assign_event_time_table, ref.EVENT_TIMES),
    (on_tables.parse_outcome_summary, ref.OUTCOME_SUMMARY),
    (on_tables.dedup_audit_by_device, ref.DEDUP_AUDIT),
    (on_tables.raw_daily_kpis, ref.RAW_DAILY_KPIS),
    (on_tables.scan_edge_logs, ref.EDGE_ROWS),
    (on_tables.earliest_between, ref.EARLIEST_ROWS),
    (on_tables.backfill_page_plan, ref.PAGE_PLAN),
    (on_tables.edge_late_rows, ref.LATE_WRITTEN_ROWS),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[str(i) for i in range(len(MORE_CASES))])
def test_more_match_reference(spark, folder, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duckdb_result(folder, sql)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9)
