"""Repeated loads, comparison with missing numbers, and files that arrive late.  All rows are made up."""

import os
import time
from telemetra.sinks.tables import append_new
from telemetra.sources.topics import read_message_stream


def test_repeated_load_adds_no_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP '2026-03-02 01:00:00'), (2, NULL) AS t(id, at)")
    for _ in range(3):
        append_new(rows, path, ("id",), "at")
    append_new(rows, "file:" + path, ("id",), "at")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_old_file_is_read_after_restart(spark, tmp_path):
    landing, state, out = (str(tmp_path / n) for n in ("landing", "state", "out"))
    message = "SELECT 'k' key, '{}' value, 't' topic, 0 partition, {} `offset`, TIMESTAMP '2026-03-02 01:00:00' timestamp"

    def land(offset: int, age_days: int) -> None:
        made = str(tmp_path / f"made{offset}")
        spark.sql(message.replace("{} `", f"{offset}L `")).coalesce(1).write.parquet(made)
        part = next(n for n in os.listdir(made) if n.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        then = time.time() - age_days * 86_400
        os.utime(os.path.join(made, part), (then, then))
        os.link(os.path.join(made, part), os.path.join(landing, f"{offset}.parquet"))

    def run() -> None:
        stream = read_message_stream(spark, landing).writeStream.format("parquet")
        stream.option("checkpointLocation", state).trigger(availableNow=True).start(out).awaitTermination()

    land(1, 0)
    run()
    land(2, 30)
    run()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 2]
