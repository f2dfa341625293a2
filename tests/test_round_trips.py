"""Encoders decode back to their input; paging, routing and sketches keep their promises."""

import json

import pytest
from pyspark.sql import functions as F

from telemetra.operators.parse import parse_envelope
from telemetra.plans import on_tables
from telemetra.sources import edge_logs as edge
from telemetra.sources.topics import read_kpi_events, read_parsed_events


def test_envelope_parses_back(spark, folder):
    logs = on_tables.scan_edge_logs(spark, folder)
    env = edge.build_envelope(logs).withColumn("topic", F.lit("sensor.env.raw"))
    back = parse_envelope(env.withColumnRenamed("payload", "sent"), "value")
    bad = back.filter(
        F.col("parse_error").isNotNull()
        | ~F.col("edge_ingest_time").eqNullSafe(F.col("received_at"))
        | ~F.col("payload").eqNullSafe(F.col("sent"))
    )
    assert bad.count() == 0
    sample = [json.loads(r["value"]) for r in env.limit(50).collect()]
    assert all(list(v) == ["received_at", "tenant_id", "line_id", "process", "device_type", "metric", "payload"]
               for v in sample)


def _same_events(original, decoded, cols):
    a = original.select(*cols).exceptAll(decoded.select(*cols)).count()
    b = decoded.select(*cols).exceptAll(original.select(*cols)).count()
    return a == 0 and b == 0


def test_parsed_events_round_trip(spark, folder):
    original = on_tables.read_parsed_events_table(spark, folder)
    msgs = on_tables.publish_parsed_events(spark, folder).withColumn("timestamp", F.current_timestamp())
    decoded, aside = read_parsed_events(msgs.withColumn("topic", F.lit("sensor.parsed")))
    assert aside.count() == 0
    cols = [c for c in original.columns if c not in ("topic", "timestamp", "value_num")]
    assert _same_events(original, decoded, cols)
    nan_safe = original.select("offset", "partition", F.coalesce(F.col("value_num").cast("string"), F.lit("null")))
    assert nan_safe.exceptAll(decoded.select("offset", "partition",
                                             F.coalesce(F.col("value_num").cast("string"), F.lit("null")))).count() == 0


def test_kpi_events_round_trip(spark, folder):
    original = on_tables.read_kpi_events_table(spark, folder)
    msgs = on_tables.publish_kpi_events(spark, folder).withColumn("timestamp", F.current_timestamp())
    decoded, aside = read_kpi_events(msgs.withColumn("topic", F.lit("kpi.event")))
    assert aside.count() == 0
    cols = [c for c in original.columns if c not in ("topic", "timestamp", "key")]
    assert _same_events(original, decoded, cols)
    keys = msgs.select("key").distinct().collect()
    assert all("|" in r["key"] for r in keys)


def test_paging_with_cursor_over_ties(spark):
    import datetime as dt

    # Made-up file: 2500 rows share one receive time, then 10 later rows.
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("f.sqlite", i, t0, "machine.raw", None, None, None, None, None, "p") for i in range(2500)]
    rows += [("f.sqlite", 2500 + i, t0 + dt.timedelta(seconds=i + 1), "machine.raw", None, None, None, None, None, "p")
             for i in range(10)]
    logs = spark.createDataFrame(rows, "source_file string, id bigint, received_at timestamp, topic string, "
                                       "tenant_id string, line_id string, process string, device_type string, "
                                       "metric string, payload string")
    seen, after, after_id = [], None, None
    while True:
        page = edge.earliest_between(logs, after, None, 1000, after_id).orderBy("rn").collect()
        if not page:
            break
        seen += [r["id"] for r in page]
        after, after_id = page[-1]["received_at"].replace(tzinfo=dt.timezone.utc), page[-1]["id"]
    assert sorted(seen) == list(range(2510)) and len(seen) == len(set(seen))


def test_routes_partition_sensor_events(spark, folder):
    routed = on_tables.route_events_table(spark, folder)
    sensors = routed.filter(F.col("topic") == "sensor.parsed")
    assert sensors.count() == on_tables.read_parsed_events_table(spark, folder).count()
    assert set(r["target"] for r in sensors.select("target").distinct().collect()) <= {"env", "scale", "machine"}
    assert routed.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_device_sketch_accuracy(spark, folder):
    approx = on_tables.approx_distinct_devices_daily(spark, folder)
    from telemetra.functions.times import utc_date
    from telemetra.operators.kpi import assign_event_time

    ev = assign_event_time(on_tables.read_parsed_events_table(spark, folder)).filter(F.col("dev_eui").isNotNull())
    exact = ev.groupBy("tenant_id", "line_id", utc_date(F.col("record_time")).alias("day")).agg(
        F.count_distinct("dev_eui").alias("exact"), F.count(F.lit(1)).alias("n"))
    key = [approx[c].eqNullSafe(exact[c]) for c in ("tenant_id", "line_id", "day")]
    j = approx.join(exact, key[0] & key[1] & key[2]).collect()
    assert len(j) == approx.count() == exact.count()
    for r in j:
        assert r["events"] == r["n"]
        if r["exact"] <= 100:
            assert r["devices"] == r["exact"]
        else:
            assert abs(r["devices"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_are_ranked_values(spark, folder):
    q = on_tables.approx_unit_weight_quantiles(spark, folder).collect()
    assert q
    for r in q:
        assert r["p05"] <= r["p50"] <= r["p95"] and r["n"] > 0
