"""KPIs that depend on the order of arrival, against a plain loop over the records."""

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telemetra.operators.kpi import select_weighings, tumbling_window, watermark_effect
from telemetra.plans import kpi_revisions, on_tables
from telemetra.sources.topics import read_message_stream, read_messages, read_parsed_events
from telemetra.streaming.live_kpis import live_values, run_live_kpis
from telemetra.tables import table_path
from tests.conftest import data_root
from tests.helpers import T0, at, iso, messages
from tests.test_streaming import land_in_parts, publish

GRACE_S = 120


def weighings(spark, folder):
    """Weighings in arrival order as (KPI type, tenant, line), window, window end, time, weight and day of arrival."""
    rows = tumbling_window(select_weighings(on_tables.read_parsed_events_table(spark, folder)))
    rows = rows.orderBy("timestamp", "partition", "offset").withColumn("day", F.to_date("timestamp")).collect()
    return [((r.kpi_type, r.tenant_id, r.line_id), r.window_start, r.window_end, r.record_time, r.value_num, r.day) for r in rows]


def value(kind, weights):
    weights = [w for w in weights if w is not None]
    if kind == "production":
        return sum(weights)
    return sum(13 <= w <= 15 for w in weights) / len(weights) if weights else 0.0


def kept_by_loop(rows, clock_of):
    clocks, kept = {}, defaultdict(list)
    for group, start, end, time, weight, _ in rows:
        clock = clock_of(group)
        clocks[clock] = max(clocks.get(clock, time), time)
        if (clocks[clock] - end).total_seconds() < GRACE_S:
            kept[group, start].append(weight)
    return kept, clocks


def same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys() and want
    for key in want:
        for a, b in zip(got[key], want[key], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9) or a != a and b != b, (key, got[key], want[key])


@pytest.mark.parametrize("scale,parts", [("sf0.001", 1), ("sf0.001", 4), ("odd", 3)])
def test_live_kpis_in_any_micro_batches(spark, tmp_path, scale, parts):
    folder, land, run = os.path.join(data_root(), scale), str(tmp_path / "bus"), str(tmp_path / "run")
    files = land_in_parts(table_path(folder, "bus_messages"), land, parts, ["timestamp", "partition", "offset"])
    # The job stops after the first file and goes on later.
    for some in (files[:1], files[1:]):
        for file in some:
            publish(file)
        run_live_kpis(read_message_stream(spark, land, "*.parquet", max_files=1), run)
    rows = weighings(spark, folder)
    kept, clocks = kept_by_loop(rows, lambda group: group)
    ends = {(group, start): end for group, start, end, *_ in rows}
    want = {
        (group, start): (value(group[0], ws), len(ws), (clocks[group] - ends[group, start]).total_seconds() >= GRACE_S)
        for (group, start), ws in kept.items()
    }
    got = live_values(spark, run).collect()
    same({((r.kpi_type, r.tenant_id, r.line_id), r.window_start): (r.value_num, r.weighings, r.closed) for r in got}, want)
    last = spark.read.parquet(os.path.join(run, "windows")).where(F.col("batch") == parts - 1)
    # Windows that closed before the last micro-batch have left the state.
    assert parts == 1 or last.count() < len(want)
    assert spark.read.parquet(os.path.join(run, "topics")).count() >= len(want)


def test_one_watermark_for_all(spark, folder):
    rows = weighings(spark, folder)
    sides = [kept_by_loop(rows, clock_of)[0] for clock_of in (lambda group: group, lambda group: None)]
    windows = defaultdict(int)
    for group, start, *_ in rows:
        windows[group, start] += 1
    want = {}
    for (group, start), n in windows.items():
        batch, stream = (side.get((group, start), []) for side in sides)
        values = [value(group[0], side) if side else None for side in (batch, stream)]
        want[group, start] = (n, len(batch), len(stream), len(stream) - len(batch), *values)
    got = watermark_effect(tumbling_window(select_weighings(on_tables.read_parsed_events_table(spark, folder)))).collect()
    measures = ["weighings", "batch_kept", "stream_kept", "extra", "batch_value", "stream_value"]
    same({((r.kpi_type, r.tenant_id, r.line_id), r.window_start): tuple(r[m] for m in measures) for r in got}, want)


def test_busy_line_closes_days_for_all_under_one_watermark(spark):
    # Made-up weighings: the second line reports its last hour after the first has begun a new day.
    made = [("L01", 23 * 60, 10.0), ("L02", 22 * 60, 1.0), ("L01", 24 * 60 + 5, 20.0), ("L02", 23 * 60, 2.0)]
    day = T0.replace(hour=0)
    values = [json.dumps({"edgeIngestTime": iso(at(minute, day)), "tenantId": "F01", "lineId": line, "deviceType": "PACK_SCALE",
                          "metric": "WEIGHT", "valueNum": weight}) for line, minute, weight in made]
    events = read_parsed_events(messages(spark, values, "sensor.parsed"))[0]
    got = watermark_effect(tumbling_window(select_weighings(events))).orderBy("window_start", "line_id").collect()
    assert [(r.line_id, r.extra, r.batch_value, r.stream_value) for r in got] == [
        ("L01", 0, 10.0, 10.0), ("L02", -1, 3.0, 1.0), ("L01", 0, 20.0, 20.0)]


def test_revisions_merge_once(spark, folder, tmp_path):
    events = read_parsed_events(read_messages(spark, table_path(folder, "bus_messages")))[0]
    early, path = F.col("timestamp") < "2026-03-15", str(tmp_path / "sums")
    for batch in (~early, early, early):
        kpi_revisions.merge_batches(events.where(batch), path)
    so_far, last, want = defaultdict(list), {}, {}
    by_day = defaultdict(list)
    for group, start, _, _, weight, day in weighings(spark, folder):
        by_day[day, group, start].append(weight)
    for (day, group, start), weights in sorted(by_day.items(), key=lambda item: item[0][0]):
        so_far[group, start] += weights
        now = value(group[0], so_far[group, start])
        want[group, start, day] = (now, last.get((group, start)), len(weights), len(so_far[group, start]))
        last[group, start] = now
    for got in (kpi_revisions.revisions(spark, path), on_tables.kpi_revisions_table(spark, folder)):
        same({((r.kpi_type, r.tenant_id, r.line_id), r.window_start, r.batch_day): (r.value_num, r.previous_value, r.added, r.weighings)
              for r in got.collect()}, want)
