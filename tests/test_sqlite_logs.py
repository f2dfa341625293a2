"""Edge log files read from SQLite: every file, every row, bounds applied on instants."""

import datetime as dt
import sqlite3

from telemetra.sources.sqlite_logs import scan_sqlite_logs

ROWS = {
    # Made-up gateway rows for the test: ties, a late row, varying fraction digits and an offset.
    "F01_g1_sensor.scale.raw.sqlite": [
        (1, "2026-03-02T10:00:00Z", "sensor.scale.raw", "F01", "L01", "QC", "UNIT_SCALE", "WEIGHT", '{"devEui":"a"}'),
        (2, "2026-03-02T10:00:00.5Z", "sensor.scale.raw", "F01", "L01", "QC", "UNIT_SCALE", "WEIGHT", None),
        (3, "2026-03-02T10:00:00.500000Z", "sensor.scale.raw", "F01", None, "qc", "UNIT_SCALE", "", "x"),
        (4, "2026-03-02T09:00:00Z", "sensor.scale.raw", "F01", "L01", "QC", "UNIT_SCALE", "WEIGHT", "late"),
    ],
    "F02_g1_machine.raw.sqlite": [
        (1, "2026-03-02T19:00:00.123+09:00", "machine.raw", "F02", " L02", "FRY", "FRYER_OIL", "OIL_TEMP", "{}"),
    ],
}


def make_folder(tmp_path):
    for name, rows in ROWS.items():
        con = sqlite3.connect(tmp_path / name)
        con.execute("CREATE TABLE raw_logs (id INTEGER PRIMARY KEY, received_at TEXT, topic TEXT, tenant_id TEXT, "
                    "line_id TEXT, process TEXT, device_type TEXT, metric TEXT, payload TEXT)")
        con.executemany("INSERT INTO raw_logs VALUES (?,?,?,?,?,?,?,?,?)", rows)
        con.commit()
        con.close()
    (tmp_path / "sub").mkdir()
    return str(tmp_path)


def test_reads_every_file(spark, tmp_path):
    rows = scan_sqlite_logs(spark, make_folder(tmp_path)).collect()
    assert len(rows) == 5
    by = {(r["source_file"], r["id"]): r for r in rows}
    assert by[("F02_g1_machine.raw.sqlite", 1)]["received_at"] == dt.datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert by[("F02_g1_machine.raw.sqlite", 1)]["line_id"] == " L02"
    assert by[("F01_g1_sensor.scale.raw.sqlite", 3)]["line_id"] is None


def test_large_files_are_read_in_parts(spark, tmp_path):
    folder = make_folder(tmp_path)
    whole, parts = scan_sqlite_logs(spark, folder), scan_sqlite_logs(spark, folder, part_bytes=4096)
    assert parts.rdd.getNumPartitions() > whole.rdd.getNumPartitions() == 2
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_bounds_compare_instants(spark, tmp_path):
    folder = make_folder(tmp_path)
    rows = scan_sqlite_logs(spark, folder, start="2026-03-02T10:00:00Z", cutoff="2026-03-02T10:00:00.5Z").collect()
    assert sorted((r["source_file"][:3], r["id"]) for r in rows) == [("F01", 2), ("F01", 3), ("F02", 1)]
    rows = scan_sqlite_logs(spark, folder, start="2026-03-02T09:59:59Z", cutoff="2026-03-02T10:00:00Z").collect()
    assert sorted((r["source_file"][:3], r["id"]) for r in rows) == [("F01", 1)]
