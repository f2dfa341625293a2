"""Edge rows that never reached the raw topics, against a plain loop."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from telemetra.operators.parse import parse_envelope, parse_uplink
from telemetra.plans import edge_gaps
from telemetra.plans.edge_jobs import edge_parsed
from telemetra.settings import DEDUP_TTL_MS, RAW_TOPICS
from telemetra.sources.edge_logs import scan_edge_logs
from telemetra.sources.topics import read_messages, read_raw_topics
from telemetra.tables import table_path
from tests.helpers import MESSAGE_DDL, at, envelope, messages, uplink


def millis(time):
    return int(time.timestamp() * 1000)


def by_loop(logs, raw):
    """(source_file, id) of the rows to publish."""
    arrived = defaultdict(list)
    for r in parse_uplink(parse_envelope(raw)).where("parse_error IS NULL").collect():
        if r.edge_ingest_time:
            arrived[r.dev_eui, r.f_cnt].append(millis(r.edge_ingest_time))
    return {
        (r.source_file, r.id) for r in edge_parsed(logs).collect()
        if not r.parse_error and None not in (r.dev_eui, r.f_cnt, r.topic)
        and not any(abs(millis(r.edge_ingest_time) - t) <= DEDUP_TTL_MS for t in arrived[r.dev_eui, r.f_cnt])
    }


def names(rows):
    return [(r.source_file, r.id) for r in rows.select("source_file", "id").collect()]


def as_raw(published):
    return published.select("key", "value", "topic", F.lit(9).alias("partition"), F.col("id").alias("offset"),
                            F.current_timestamp().alias("timestamp"))


def test_tables(spark, folder, tmp_path):
    logs = scan_edge_logs(spark, table_path(folder, "edge_logs"))
    raw = read_raw_topics(read_messages(spark, table_path(folder, "raw_messages")))
    for _ in range(2):
        paths = edge_gaps.publish_gaps(logs, raw, str(tmp_path))
        published = spark.read.parquet(paths["messages"])
        found = names(published)
        assert len(found) == len(set(found)) and set(found) == by_loop(logs, raw)
    aside = names(spark.read.parquet(paths["set_aside"]))
    assert len(aside) == len(set(aside)) and not set(aside) & set(found)
    assert edge_gaps.gaps(logs, raw.unionByName(as_raw(published)))[0].isEmpty()


def test_window_borders(spark):
    # Made-up frames whose times lie around the border of the window, to the millisecond.
    draw = random.Random(5)
    times = [k * 30 + d / 60_000 for k in range(-3, 4) for d in (-1, 0, 1)]
    frame = lambda: uplink(draw.choice("ab"), draw.choice([1, 2, 3]))
    raw = messages(spark, [envelope(at(draw.choice(times)).isoformat(timespec="milliseconds").replace("+00:00", "Z"), frame())
                           for _ in range(12)])
    rows = [(i, at(draw.choice(times)), draw.choice([*RAW_TOPICS, None]), "F01", "L01", "QC", "UNIT_SCALE", "WEIGHT", frame(), "gw-1")
            for i in range(150)]
    logs = spark.createDataFrame(rows, "id bigint, received_at timestamp, topic string, tenant_id string, line_id string, "
                                       "process string, device_type string, metric string, payload string, source_file string")
    messages_, aside = edge_gaps.gaps(logs, raw)
    want = by_loop(logs, raw)
    assert set(names(messages_)) == want and 0 < len(want) < 150
    assert {r.reason for r in aside.collect()} == {"no topic"}


def test_without_raw_records(spark):
    logs = spark.createDataFrame([(1, at(0), RAW_TOPICS[0], "F01", "L01", "QC", "UNIT_SCALE", "WEIGHT", p, "gw-1") for p in (uplink(),)],
                                 "id bigint, received_at timestamp, topic string, tenant_id string, line_id string, "
                                 "process string, device_type string, metric string, payload string, source_file string")
    assert names(edge_gaps.gaps(logs, spark.createDataFrame([], MESSAGE_DDL))[0]) == [("gw-1", 1)]


def test_arrivals_are_not_sent_through_the_driver(spark):
    """Whatever size the planner expects of parsed records."""
    raw = messages(spark, [envelope(payload=uplink())])
    logs = spark.createDataFrame([], "id bigint, received_at timestamp, topic string, tenant_id string, line_id string, "
                                 "process string, device_type string, metric string, payload string, source_file string")
    plan = edge_gaps.gaps(logs, raw)[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
