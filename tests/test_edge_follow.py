"""Edge log files that grow, arrive late and are collected again (rows made up for the test)."""

import os

import pyarrow.parquet as pq

from telemetra.plans import edge_follow
from telemetra.sources.edge_logs import EDGE_FILE_SCHEMA


def write(spark, path, ids, file="a.sqlite", day=3, topic="machine.raw"):
    rows = [(i, f"2026-03-{day + i % 2:02d}T10:00:00Z", topic, "F01", "L01", "MIX", "MIXER", "RPM", "{}", file) for i in ids]
    pq.write_table(spark.createDataFrame(rows, EDGE_FILE_SCHEMA).toArrow(), path)


def test_every_row_is_published_once(spark, tmp_path):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    write(spark, logs / "a.parquet", range(10))
    ids = lambda: sorted((r.source_file, r.id) for r in edge_follow.published(spark, out).collect())

    edge_follow.publish_changes(spark, str(logs), out, cutoff="2026-03-03T12:00:00Z")
    assert ids() == [("a.sqlite", i) for i in range(0, 10, 2)]
    edge_follow.publish_changes(spark, str(logs), out)
    assert ids() == [("a.sqlite", i) for i in range(10)]
    assert edge_follow.publish_changes(spark, str(logs), out) == 0

    # The same file again with more rows, one that landed late with an old time, and rows without a topic.
    write(spark, logs / "a.parquet", range(15))
    write(spark, logs / "b.parquet", range(3), "b.sqlite", day=1)
    os.utime(logs / "b.parquet", (1_000_000_000, 1_000_000_000))
    write(spark, logs / "c.parquet", range(4), "c.sqlite", topic=None)
    assert edge_follow.publish_changes(spark, str(logs), out) == 3
    assert ids() == [("a.sqlite", i) for i in range(15)] + [("b.sqlite", i) for i in range(3)]
    assert spark.read.parquet(os.path.join(out, "without-topic")).count() == 4
