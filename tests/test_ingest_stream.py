"""The continuous loader stops between two tables, goes on, and stores every record once."""

import os

import pytest

from telemetra.plans import on_tables, runners
from telemetra.sources.topics import read_message_stream, read_messages
from telemetra.streaming import ingest
from telemetra.tables import table_path
from tests.test_streaming import land_in_parts, publish, rows

COLUMNS = ["target", "topic", "partition", "offset", "recorded_at", "tenant_id", "line_id", "value"]


def test_stop_between_tables(spark, folder, tmp_path, monkeypatch):
    land, out, store = str(tmp_path / "bus"), str(tmp_path / "out"), ingest.store_batch
    for file in land_in_parts(os.path.join(folder, "bus_messages.parquet"), land, 3, ["timestamp", "partition", "offset"]):
        publish(file)
    run = lambda: ingest.run_ingest_stream(read_message_stream(spark, land, "*.parquet", max_files=1), out, str(tmp_path / "run"))

    def failing(batch, path, batch_id, time_col):
        if batch_id == 1 and path.endswith(ingest.MACHINE_TABLE):
            raise OSError("no space left")
        store(batch, path, batch_id, time_col)

    monkeypatch.setattr(ingest, "store_batch", failing)
    with pytest.raises(Exception, match="no space left"):
        run()
    monkeypatch.setattr(ingest, "store_batch", store)
    run()
    got = on_tables.loaded_values(spark, folder, out)
    # A run without a stop, in one micro-batch, and what the readers find.
    text = [*COLUMNS[:-1], "CAST(value AS string)"]
    whole = on_tables.ingest_serving_stream(spark, folder)
    assert rows(got.selectExpr(*text), ["*"]) == rows(whole.selectExpr(*text), ["*"])
    assert rows(got, COLUMNS[:4]) == rows(on_tables.route_events_table(spark, folder), ["target", *COLUMNS[1:4]])
    aside = spark.read.parquet(os.path.join(out, "tables", ingest.QUARANTINE_TABLE))
    assert rows(aside, COLUMNS[1:4]) == rows(on_tables.ingest_quarantine(spark, folder), COLUMNS[1:4])


def test_few_files_a_day(spark, folder, tmp_path):
    bus = read_messages(spark, table_path(folder, "bus_messages"))
    written = spark.read.parquet(runners.run_ingest(bus, str(tmp_path))[runners.SCALE_TABLE])
    days = written.select("day").distinct().count()
    assert len(written.inputFiles()) <= 2 * days
