"""Reports on devices against plain Python over the same records."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from telemetra.operators import devices, series
from telemetra.operators.kpi import assign_event_time, select_weighings, tumbling_window
from telemetra.operators.parse import parse_envelope, parse_uplink
from telemetra.sources.topics import read_messages, read_parsed_events
from telemetra.tables import table_path
from tests.helpers import at, envelope, iso, messages, uplink


@pytest.fixture(scope="module")
def events(spark, folder):
    return read_parsed_events(read_messages(spark, table_path(folder, "bus_messages")))[0].cache()


def test_device_history(events):
    routing = {(r.topic, r.partition, r.offset): r for r in series.repaired_routing(events).collect()}
    moments = defaultdict(dict)
    for r in sorted(assign_event_time(events).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.dev_eui:
            fixed = routing[r.topic, r.partition, r.offset]
            moments[r.dev_eui][r.record_time] = (*[fixed[f] for f in series.ROUTING_FIELDS], r.device_name)
    want = set()
    for device, seen in moments.items():
        periods = []
        for time in sorted(seen):
            if not periods or periods[-1][2] != seen[time]:
                periods.append([time, time, seen[time]])
            periods[-1][1] = time
        ends = [p[0] for p in periods[1:]] + [None]
        want |= {(device, start, end, last, *what) for (start, last, what), end in zip(periods, ends)}
    got = [tuple(r) for r in devices.device_history(events).collect()]
    assert len(got) == len(want) and set(got) == want


def losses(frames):
    """Frames, lost and restarts per device and day from (device, time, counter)."""
    out, last = defaultdict(lambda: [0, 0, 0]), {}
    for device, time, count in sorted(set(frames)):
        day, before = out[device, time.date()], last.get(device)
        day[0] += 1
        if before is not None:
            day[1] += max(0, count - before - 1)
            day[2] += count < before
        last[device] = count
    return {key: tuple(n) for key, n in out.items()}


def found_losses(parsed):
    return {(r.dev_eui, r.day): (r.frames, r.lost, r.restarts) for r in devices.uplink_losses(parsed).collect()}


def test_uplink_losses(spark, folder):
    parsed = parse_uplink(parse_envelope(read_messages(spark, table_path(folder, "raw_messages")))).cache()
    usable = [r for r in parsed.collect() if not r.parse_error and r.event_time and r.dev_eui and (r.f_cnt or 0) > 0]
    assert found_losses(parsed) == losses([(r.dev_eui.lower(), r.event_time, r.f_cnt) for r in usable])


def test_uplink_losses_over_hours_and_days(spark):
    # Made-up frames: a gap, a frame sent twice, one counter at two times, and a restart on the next day.
    counters = [(0, "A1", 7), (1, "a1", 8), (90, "a1", 11), (90, "A1", 11), (95, "a1", 11), (24 * 60, "a1", 2), (24 * 60 + 1, "a1", 5)]
    raw = messages(spark, [envelope(payload=uplink(d, n, time=iso(at(m)))) for m, d, n in reversed(counters)])
    day = at(0).date()
    assert found_losses(parse_uplink(parse_envelope(raw))) == {("a1", day): (4, 2, 0), ("a1", day + dt.timedelta(1)): (2, 2, 1)}


def scale_facts(events):
    groups = defaultdict(lambda: defaultdict(list))
    for r in tumbling_window(select_weighings(events)).collect():
        if r.dev_eui is not None and r.value_num is not None and r.value_num == r.value_num:
            groups[tuple(r[c] for c in devices.SCALE_GROUP)][r.dev_eui].append(r.value_num)
    for group, scales in groups.items():
        for device, own in scales.items():
            peers = [v for other, values in scales.items() if other != device for v in values]
            yield (*group, device), (len(own), len(peers), statistics.median(own), statistics.median(peers) if peers else None)


def check_scales(events):
    want = dict(scale_facts(events))
    rows = devices.scale_medians(events).collect()
    got = {tuple(r[c] for c in (*devices.SCALE_GROUP, "dev_eui")): r for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for key, (n, peers, own, peer) in want.items():
        r = got[key]
        assert (r.weighings, r.peer_weighings) == (n, peers)
        assert (r.own_median, r.peer_median) == (pytest.approx(own), None if peer is None else pytest.approx(peer))
    return Counter(peers > 0 for _, peers, _, _ in want.values())


def test_scale_medians(events):
    check_scales(events)


def test_scale_medians_with_many_ties(spark):
    # Made-up weighings of up to five scales per line with few different values.
    rows = [("WEIGHT", "UNIT_SCALE", f"F{i % 3}" if i % 3 else None, f"L{i % 7}", f"d{i * i % (1 + i % 5)}",
             float((i * 37) % 11 - 2), at(i), at(i)) for i in range(600)]
    ddl = ("metric string, device_type string, tenant_id string, line_id string, dev_eui string, value_num double, "
           "edge_ingest_time timestamp, timestamp timestamp")
    seen = check_scales(spark.createDataFrame(rows, ddl))
    assert seen[True] > 20
