"""Recovery of records whose times have no zone, against a plain loop.  The records are made up."""

import random

from telemetra.plans import on_tables, replay
from tests.helpers import at, envelope, messages, uplink
from tests.test_streaming import rows

TTL_MIN = 30


def made(spark, seed):
    """Messages with their minute, device and counter; a third of the times lack a zone."""
    draw, values, facts = random.Random(seed), [], []
    for _ in range(160):
        minute, device, count = draw.randrange(0, 400, 5), draw.choice(["a", "b", None]), draw.choice([1, 2, 2, None])
        zone = draw.choice(["Z", "Z", ""])
        time = at(minute).strftime(f"%Y-%m-%d{draw.choice('T ') if not zone else 'T'}%H:%M:%S") + zone
        body = uplink(device, count) if count else '{"deviceInfo": {"devEui": "a"}}'
        values.append(envelope(time, body, metric=draw.choice(["WEIGHT", "WEIGHT", "WEIGHT", None])))
        facts.append((minute, (device if count else "a"), count, bool(zone), '"metric": null' not in values[-1]))
    bad = [envelope("2026-03-02", uplink()), "{broken", None, envelope(payload=uplink(time="2026-03-02 10:00:00"))]
    return messages(spark, values + bad), facts


def by_loop(facts):
    anchors, events, out = {}, [], {}
    for minute, device, count, parsed, metric in facts:
        if parsed:
            key = (device, count)
            if None not in key:
                if key in anchors and minute - anchors[key] <= TTL_MIN:
                    continue
                anchors[key] = minute
            if device and metric:
                events.append((device, count, minute))
    for i, (minute, device, count, parsed, metric) in enumerate(facts):
        if parsed:
            continue
        near = device and count and any((d, c) == (device, count) and abs(m - minute) <= TTL_MIN for d, c, m in events)
        out[i] = "null_event" if not (device and metric) else "duplicate" if near else "recovered"
        if out[i] == "recovered":
            events.append((device, count, minute))
    return out


def test_outcomes_equal_plain_loop(spark):
    seen = set()
    for seed in (1, 2):
        raw, facts = made(spark, seed)
        got = {r.offset: r.outcome for r in replay.replayed(raw).collect()}
        n = len(facts)
        # The last one has a readable time again, and a device and counter of its own.
        assert got == by_loop(facts) | {n: "still_failed", n + 1: "still_failed", n + 2: "still_failed", n + 3: "recovered"}
        seen |= set(got.values())
    assert seen == {"still_failed", "null_event", "duplicate", "recovered"}


def test_second_run_publishes_nothing(spark, tmp_path):
    raw, _ = made(spark, 3)
    outcomes = replay.replayed(raw)
    for _ in range(2):
        published = spark.read.parquet(replay.publish_recovered(outcomes, str(tmp_path)))
        assert published.count() == outcomes.where("outcome = 'recovered'").count() > 0


def test_large_key_form_equals_dedup(spark, folder):
    columns = ["topic", "partition", "offset", "kept"]
    assert rows(on_tables.dedup_hot_key_scan(spark, folder), columns) == rows(on_tables.dedup_ttl_table(spark, folder), columns)
