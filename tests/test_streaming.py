"""Streaming forms agree with batch, across micro-batches and restarts."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemetra.plans import on_tables
from telemetra.sources.topics import read_message_stream
from telemetra.streaming.dedup_stream import BUCKET, TIME_MS, ttl_dedup_processor
from telemetra.streaming.jobs import dedup_decisions_stream, edge_log_stream, kpi_updates_stream, last_values
from telemetra.streaming.runner import run_to_parquet


@pytest.fixture(scope="module")
def small():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def land_in_parts(src: str, dest: str, parts: int, sort_by: list[str]) -> list[str]:
    """Split a table into files in arrival order; returns the file paths, not yet in ``dest``."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in sort_by])
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def publish(path: str) -> None:
    os.rename(path, path.removesuffix(".staged"))


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_dedup_stream_matches_batch_across_restart(spark, small, tmp_path):
    land = str(tmp_path / "raw")
    files = land_in_parts(os.path.join(small, "raw_messages.parquet"), land, 4,
                          ["timestamp", "topic", "partition", "offset"])
    run = str(tmp_path / "run")
    for f in files[:2]:
        publish(f)
    dedup_decisions_stream(read_message_stream(spark, land, "*.parquet", max_files=1), run)
    for f in files[2:]:
        publish(f)
    out = dedup_decisions_stream(read_message_stream(spark, land, "*.parquet", max_files=1), run)
    stream = spark.read.parquet(out)
    cols = ["topic", "partition", "offset", "kept"]
    assert rows(stream, cols) == rows(on_tables.dedup_ttl_table(spark, small), cols)


def test_running_kpis_stream_final_values(spark, small, tmp_path):
    land = str(tmp_path / "bus")
    for f in land_in_parts(os.path.join(small, "bus_messages.parquet"), land, 3, ["timestamp", "partition", "offset"]):
        publish(f)
    updates = kpi_updates_stream(read_message_stream(spark, land, "*.parquet", max_files=1), str(tmp_path / "run"))
    final = last_values(spark, updates)
    batch = on_tables.kpi_backfill_recompute(spark, small)
    cols = ["tenant_id", "line_id", "kpi_type", "window_start"]
    got = {tuple(r[:4]): r[4] for r in rows(final, [*cols, "value_num"])}
    want = {tuple(r[:4]): r[4] for r in rows(batch, [*cols, "value_num"])}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, nan_ok=True)


def test_tail_restart_no_loss_no_repeat(spark, small, tmp_path):
    land = str(tmp_path / "edge")
    files = land_in_parts(os.path.join(small, "edge_logs.parquet"), land, 3, ["source_file", "id"])
    run = str(tmp_path / "run")
    publish(files[0])
    run_to_parquet(edge_log_stream(spark, land, "*.parquet", max_files=1), run)
    for f in files[1:]:
        publish(f)
    out = run_to_parquet(edge_log_stream(spark, land, "*.parquet", max_files=1), run)
    cols = ["source_file", "id", "received_at", "payload"]
    assert rows(spark.read.parquet(out), cols) == rows(on_tables.scan_edge_logs(spark, small), cols)


def test_parser_stream_publishes_like_batch(spark, small, tmp_path):
    from telemetra.streaming.jobs import run_parser_stream

    land = str(tmp_path / "raw")
    for f in land_in_parts(os.path.join(small, "raw_messages.parquet"), land, 2,
                           ["timestamp", "topic", "partition", "offset"]):
        publish(f)
    out = str(tmp_path / "out")
    run_parser_stream(read_message_stream(spark, land, "*.parquet", max_files=1), out, str(tmp_path / "run"))
    parsed = spark.read.parquet(os.path.join(out, "topics", "sensor.parsed"))
    letters = spark.read.parquet(os.path.join(out, "topics", "sensor.parse.dlq"))
    assert parsed.count() == on_tables.parse_raw_topics(spark, small).count()
    assert letters.count() == on_tables.parser_dead_letters(spark, small).count()


def test_kpi_stream_publishes_events(spark, small, tmp_path):
    import json

    from telemetra.streaming.jobs import run_kpi_stream

    land = str(tmp_path / "bus")
    for f in land_in_parts(os.path.join(small, "bus_messages.parquet"), land, 1, ["timestamp"]):
        publish(f)
    out = str(tmp_path / "out")
    run_kpi_stream(read_message_stream(spark, land, "*.parquet"), out, str(tmp_path / "run"))
    msgs = spark.read.parquet(os.path.join(out, "topics", "kpi.event")).collect()
    assert msgs
    value = json.loads(msgs[0]["value"])
    assert list(value) == ["snapshotTime", "tenantId", "lineId", "kpiType", "kpiKey", "valueNum", "valueText",
                           "valueBool", "windowStart", "windowEnd"]


def test_realtime_publish_replays_nothing_twice(spark, small, tmp_path):
    from telemetra.sinks.messages import read_written
    from telemetra.streaming.jobs import run_realtime_publish

    land = str(tmp_path / "edge")
    files = land_in_parts(os.path.join(small, "edge_logs.parquet"), land, 2, ["source_file", "id"])
    target, run = str(tmp_path / "topics"), str(tmp_path / "run")
    publish(files[0])
    run_realtime_publish(spark, land, target, run, file_glob="*.parquet")
    publish(files[1])
    run_realtime_publish(spark, land, target, run, file_glob="*.parquet")
    written = read_written(spark, target)
    assert written.count() == on_tables.scan_edge_logs(spark, small).count()
    assert written.groupBy("source_file", "id", "value").count().filter("count > 1").count() == \
        on_tables.scan_edge_logs(spark, small).groupBy("source_file", "id", "payload").count() \
        .filter("count > 1").count()


def test_dedup_keeps_rows_in_the_pieces_they_came_in():
    """Rows are decided in arrival order over all pieces of a call, but never copied into one."""
    class Anchors(dict):
        containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__

    processor = ttl_dedup_processor(["offset"], 30, None)
    processor.anchors = Anchors({("b", 1): (100,)})
    piece = lambda *rows: pd.DataFrame(rows, columns=["offset", "dev_eui", "f_cnt", TIME_MS, BUCKET]).assign(value="text")
    pieces = [piece((3, "a", 1, 40, 0), (0, "a", 1, 0, 0)), piece((2, "a", 1, 30, 0), (1, "b", 1, 120, 0), (4, "b", 1, 131, 0))]
    got = list(processor.handleInputRows((0,), iter(pieces), None))
    assert [g.kept.tolist() for g in got] == [[True, True], [False, False, True]]
    assert [g.columns.tolist() for g in got] == [["offset", "dev_eui", "f_cnt", "value", "kept"]] * 2
    assert processor.anchors == {("a", 1): (40,), ("b", 1): (131,)}
