"""Log files that grow or land late, followed across restarts.  The rows are made up."""

import os
import sqlite3

import pyarrow.parquet as pq

from telemetra.plans import on_tables
from telemetra.sources.edge_logs import EDGE_FILE_SCHEMA
from telemetra.sources.growing_logs import follow_edge_logs
from telemetra.streaming.runner import run_to_parquet
from tests.test_streaming import rows


def land(spark, path, ids, source, day=3):
    made = [(i, f"2026-03-{day:02d}T10:00:00Z", "machine.raw", "F01", None, "MIX", "MIXER", "RPM", "{}", source) for i in ids]
    pq.write_table(spark.createDataFrame(made, EDGE_FILE_SCHEMA).toArrow(), str(path), row_group_size=4)


def grow_sqlite(path, ids):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE IF NOT EXISTS raw_logs (id INTEGER PRIMARY KEY, received_at TEXT, topic TEXT, tenant_id TEXT, "
                "line_id TEXT, process TEXT, device_type TEXT, metric TEXT, payload TEXT)")
    con.executemany("INSERT INTO raw_logs VALUES (?, '2026-03-02T10:00:00.5Z', 't', NULL, '', 'QC', 'x', 'm', 'p')", [(i,) for i in ids])
    con.commit()
    con.close()


def test_nothing_is_lost_or_repeated(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()

    def read() -> list:
        out = run_to_parquet(follow_edge_logs(spark, str(logs), part_rows=3), str(tmp_path / "run"))
        return sorted((r.source_file, r.id) for r in spark.read.parquet(out).collect())

    land(spark, logs / "a.parquet", range(10), "a")
    grow_sqlite(logs / "s.sqlite", range(1, 8))
    want = [*[("a", i) for i in range(10)], *[("s.sqlite", i) for i in range(1, 8)]]
    assert read() == want
    assert read() == want
    # Both files grow, one of them lands again as it was, and an old file lands late.
    land(spark, logs / "a.parquet", range(15), "a")
    grow_sqlite(logs / "s.sqlite", [9, 12])
    land(spark, logs / "b.parquet", range(3), "b", day=1)
    os.utime(logs / "b.parquet", (1_000_000_000, 1_000_000_000))
    want += [*[("a", i) for i in range(10, 15)], *[("b", i) for i in range(3)], ("s.sqlite", 9), ("s.sqlite", 12)]
    assert read() == sorted(want)
    land(spark, logs / "a.parquet", range(15), "a")
    assert read() == sorted(want)


def test_given_logs(spark, folder):
    columns = ["source_file", "id", "received_at", "topic", "line_id", "payload"]
    assert rows(on_tables.tail_edge_logs(spark, folder), columns) == rows(
        on_tables.scan_edge_logs(spark, folder).where("received_at > timestamp'1970-01-01'"), columns)
