"""Edge gateway log files (SQLite ``raw_logs`` tables) read straight from a folder.

Each ``*.sqlite`` file directly in the folder (not in subfolders) is read with
Python's built-in sqlite3 module, large ones by several tasks that take a range
of row ids each; the folder must be visible to the driver and every executor (a
shared mount).  Optional time bounds are
applied inside each file's query as a text prefilter widened by the largest
zone offset, and exactly on the parsed instant afterwards.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.times import parse_instant
from telemetra.schemas import EDGE_LOG_COLUMNS

FORMAT = "edge_sqlite"
RAW_SCHEMA = (
    "source_file string, id bigint, received_at string, topic string, tenant_id string, line_id string, "
    "process string, device_type string, metric string, payload string"
)
_SLACK = dt.timedelta(hours=15)
#: A task reads about this much of a file.
PART_BYTES = 64 << 20


def _edge_sqlite_source():
    """The data source class, built here so that it travels to the workers by value."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class FilePartition(InputPartition):
        """Rows of a file with ids from ``first`` to before ``end``; None leaves a side open."""

        def __init__(self, path: str, first: int | None, end: int | None):
            super().__init__(path)
            self.path, self.first, self.end = path, first, end

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.folder = options["path"]
            self.lower = options.get("received_from")
            self.upper = options.get("received_before")
            self.part_bytes = int(options["part_bytes"])

        def partitions(self):
            files = sorted(glob.glob(os.path.join(self.folder, "*.sqlite")))
            return [FilePartition(f, *ids) for f in files if os.path.isfile(f) for ids in self.id_ranges(f)]

        def id_ranges(self, path):
            """Ranges that cover all ids, also of rows that are added before the file is read."""
            import sqlite3

            parts = -(-os.path.getsize(path) // self.part_bytes)
            if parts <= 1:
                return [(None, None)]
            con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
            try:
                low, high = con.execute("SELECT (SELECT min(rowid) FROM raw_logs), (SELECT max(rowid) FROM raw_logs)").fetchone()
            finally:
                con.close()
            if low is None:
                return [(None, None)]
            inner = sorted({low + (high + 1 - low) * k // parts for k in range(1, parts)} - {low})
            return list(zip([None, *inner], [*inner, None]))

        def read(self, partition):
            import sqlite3

            sql = ("SELECT id, received_at, topic, tenant_id, line_id, process, device_type, metric, payload "
                   "FROM raw_logs")
            where, args = [], []
            if partition.first is not None:
                where.append("rowid >= ?")
                args.append(partition.first)
            if partition.end is not None:
                where.append("rowid < ?")
                args.append(partition.end)
            if self.lower:
                where.append("received_at >= ?")
                args.append(self.lower)
            if self.upper:
                where.append("received_at < ?")
                args.append(self.upper)
            if where:
                sql += " WHERE " + " AND ".join(where)
            name = os.path.basename(partition.path)
            con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
            try:
                for row in con.execute(sql, args):
                    yield (name, *row)
            finally:
                con.close()

    class EdgeSqlite(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return RAW_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

    return EdgeSqlite


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, which sqlite3 and glob need; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    return path.removeprefix("file:")


def _bound(value, shift: dt.timedelta) -> str:
    inst = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if inst.tzinfo is None:
        inst = inst.replace(tzinfo=dt.timezone.utc)
    return (inst + shift).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def scan_sqlite_logs(spark: SparkSession, folder: str, start=None, cutoff=None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of every edge log file in ``folder``, as ``scan_edge_logs`` returns it."""
    from telemetra.sources.edge_logs import restrict_range

    spark.dataSource.register(_edge_sqlite_source())
    reader = spark.read.format(FORMAT).option("path", local_path(folder)).option("part_bytes", part_bytes)
    if start is not None:
        reader = reader.option("received_from", _bound(start, -_SLACK))
    if cutoff is not None:
        reader = reader.option("received_before", _bound(cutoff, _SLACK))
    rows = reader.load().withColumn("received_at", parse_instant(F.col("received_at"), lenient=True))
    return restrict_range(rows.select(*EDGE_LOG_COLUMNS), start, cutoff)
