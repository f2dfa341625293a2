"""Time-series reports against plain Python over the same events."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from telemetra.operators import series
from telemetra.operators.kpi import assign_event_time, select_weighings
from telemetra.sources.topics import read_messages, read_parsed_events
from telemetra.tables import table_path


@pytest.fixture(scope="module")
def events(spark, folder):
    return read_parsed_events(read_messages(spark, table_path(folder, "bus_messages")))[0].cache()


def by_time(row):
    return row.record_time, row.timestamp, row.partition, row.offset


@pytest.fixture(scope="module")
def rows(events):
    return assign_event_time(events).collect()


def number(row):
    return row.value_num is not None and row.value_num == row.value_num


def place(row):
    return row.topic, row.partition, row.offset


def test_hourly_rows(events, rows):
    hours = defaultdict(list)
    for r in filter(number, rows):
        hours[r.source_id, r.record_time.replace(minute=0, second=0, microsecond=0)].append(r)
    got = series.hourly_readings(events).collect()
    assert len(got) == len(hours)
    for g in got:
        own = hours[g.source_id, g.hour]
        values = [r.value_num for r in own]
        assert (g.readings, g.min_value, g.max_value) == (len(own), min(values), max(values))
        assert g.mean_value == pytest.approx(statistics.fmean(values))
        assert g.last_value == max(own, key=by_time).value_num


def test_outliers(events, rows):
    by_series = defaultdict(list)
    for r in filter(number, rows):
        by_series[r.source_id].append(r)
    want = {}
    for own in by_series.values():
        median = statistics.median(r.value_num for r in own)
        mad = statistics.median(abs(r.value_num - median) for r in own)
        for r in own:
            away = abs(r.value_num - median)
            if mad == 0 and away > 0:
                want[place(r)] = None
            elif mad > 0 and 0.6745 * away / mad > 3.5:
                want[place(r)] = 0.6745 * away / mad
    got = {place(r): r.score for r in series.reading_outliers(events).collect()}
    assert got == pytest.approx(want)


def test_line_runs(events):
    times = defaultdict(list)
    for r in select_weighings(events).collect():
        times[r.tenant_id, r.line_id].append(r.record_time)
    want = set()
    for line, own in times.items():
        own.sort()
        begin = last = own[0]
        n, idle = 0, None
        for t in own:
            pause = (t - last).total_seconds() * 1000
            if pause > series.LINE_GAP_MS:
                want.add((*line, begin, last, n, idle))
                begin, n, idle = t, 0, round(pause)
            n, last = n + 1, t
        want.add((*line, begin, last, n, idle))
    assert {tuple(r) for r in series.line_runs(events).collect()} == want


def test_weighing_context(events, rows):
    readings = defaultdict(list)
    for r in sorted(filter(number, rows), key=by_time):
        readings[r.tenant_id, r.line_id, r.metric].append((r.record_time, r.value_num))
    got = series.weighing_context(events).collect()
    assert len(got) == select_weighings(events).count()
    for g in got:
        for name, metric in series.CONTEXT_METRICS.items():
            own = readings[g.tenant_id, g.line_id, metric] if None not in (g.tenant_id, g.line_id) else []
            at = bisect.bisect_right(own, g.record_time, key=lambda reading: reading[0])
            assert (g[f"{name}_time"], g[name]) == (own[at - 1] if at else (None, None))


def test_repaired_routing(events, rows):
    def missing(value):
        return value is None or not value.strip(" ") or value == "null"

    counts = defaultdict(Counter)
    for r in rows:
        for f in series.ROUTING_FIELDS:
            if r.dev_eui and not missing(r[f]):
                counts[r.dev_eui, f][r[f]] += 1
    usual = {k: min(c, key=lambda v: (-c[v], v.encode())) for k, c in counts.items()}
    source = {place(r): r for r in rows}
    got = series.repaired_routing(events).collect()
    assert len(got) == len(rows)
    for g in got:
        r, same = source[place(g)], True
        for f in series.ROUTING_FIELDS:
            common, value = usual.get((r.dev_eui, f)), r[f]
            if common is not None and (missing(value) or value.strip(" ").lower() == common.strip(" ").lower()):
                value = common
            same &= value == r[f]
            assert g[f] == value
        assert g.repaired == (not same)
    assert series.repaired_routing(events).where(F.col("target").isNull()).isEmpty()
