"""Loads that are repeated, and tables stored as several files."""

from telemetra.plans import on_tables, runners
from telemetra.tables import table_path
from tests.conftest import data_root


def test_edge_reload_adds_no_rows(spark, tmp_path):
    logs = table_path(f"{data_root()}/sf0.001", "edge_logs")
    rows = []
    for _ in range(2):
        letters = runners.run_edge_to_serving(spark, logs, str(tmp_path))["dead_letters"]
        stored = spark.read.parquet(letters)
        rows.append(stored.count())
        assert stored.where("day <=> to_date(edge_ingest_time)").count() == rows[-1]
    assert rows[0] == rows[1] > 0


def test_tail_reads_a_folder_of_parts(spark, tmp_path):
    logs = spark.read.parquet(table_path(f"{data_root()}/sf0.001", "edge_logs"))
    logs.repartition(3).write.parquet(table_path(str(tmp_path), "edge_logs"))
    assert on_tables.tail_edge_logs(spark, str(tmp_path)).count() == logs.count()
