"""Edge log files that grow, followed as a stream.

The stream remembers how far each file was read: the last row id of a gateway's SQLite file, and the
number of rows of a landed Parquet file, where new rows stand at the end.  So rows that are added to a
file later are read as well, a file that lands late is read from its beginning however old it is, and
nothing is read twice, also after a restart.  Files are listed directly in the folder or named alone.
A collector should write a file under another name, or one with a leading dot, and then rename it.

Parquet files are read through Arrow's file systems, SQLite files from a shared mount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.times import parse_instant
from telemetra.schemas import EDGE_LOG_COLUMNS
from telemetra.settings import EPOCH_START
from telemetra.sources.edge_logs import restrict_range

FORMAT = "growing_edge_logs"
#: A task reads at most this many rows of a SQLite file, or one row group of a Parquet file.
PART_ROWS = 200_000
SUFFIXES = (".parquet", ".sqlite")


def _growing_logs_source():
    """The data source class, built here so that it travels to the workers by value."""
    import pyarrow as pa
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    names = list(EDGE_LOG_COLUMNS)
    arrow_schema = pa.schema([(c, pa.int64() if c == "id" else pa.string()) for c in names])

    class Rows(InputPartition):
        """Rows of a file after ``first`` up to ``last``."""

        def __init__(self, path: str, first: int, last: int):
            super().__init__(path)
            self.path, self.first, self.last = path, first, last

    class Reader(DataSourceStreamReader):
        def __init__(self, options):
            self.path, self.part_rows = options["path"], int(options["part_rows"])
            self.known = {}

        def files(self):
            from pyarrow import fs

            system, root = fs.FileSystem.from_uri(self.path)
            info = system.get_file_info(root)
            found = [info] if info.is_file else system.get_file_info(fs.FileSelector(root))
            return system, [f for f in found if f.is_file and f.base_name.endswith(SUFFIXES) and f.base_name[0] not in "._"]

        def parquet(self, system, path):
            import pyarrow.parquet as pq

            return pq.ParquetFile(system.open_input_file(path))

        def sqlite(self, path):
            import sqlite3

            return sqlite3.connect(f"file:{path}?mode=ro", uri=True)

        def end(self, system, path):
            if path.endswith(".parquet"):
                with self.parquet(system, path) as file:
                    return file.metadata.num_rows
            con = self.sqlite(path)
            try:
                return con.execute("SELECT coalesce(max(rowid), 0) FROM raw_logs").fetchone()[0]
            finally:
                con.close()

        def initialOffset(self):
            return {}

        def latestOffset(self):
            system, files = self.files()
            for f in files:
                version = (f.mtime_ns, f.size)
                # SQLite may keep new rows in a log beside an unchanged file.
                if f.path.endswith(".sqlite") or self.known.get(f.path, (None,))[0] != version:
                    self.known[f.path] = (version, self.end(system, f.path))
            return {path: end for path, (_, end) in sorted(self.known.items())}

        def partitions(self, start, end):
            from pyarrow import fs

            system, parts = fs.FileSystem.from_uri(self.path)[0], []
            for path, last in end.items():
                first = start.get(path, 0)
                if first >= last:
                    continue
                if path.endswith(".parquet"):
                    with self.parquet(system, path) as file:
                        edges, at = [], 0
                        for i in range(file.metadata.num_row_groups):
                            edges.append((at, at := at + file.metadata.row_group(i).num_rows))
                else:
                    edges = [(at, at + self.part_rows) for at in range(first, last, self.part_rows)]
                parts += [Rows(path, max(a, first), min(b, last)) for a, b in edges if a < last and b > first]
            return parts

        def read(self, part):
            from pyarrow import fs

            if part.path.endswith(".parquet"):
                system = fs.FileSystem.from_uri(self.path)[0]
                with self.parquet(system, part.path) as file:
                    at = 0
                    for i in range(file.metadata.num_row_groups):
                        size = file.metadata.row_group(i).num_rows
                        if at < part.last and at + size > part.first:
                            rows = file.read_row_group(i, columns=names).select(names)
                            low = max(part.first - at, 0)
                            yield from rows.slice(low, min(part.last - at, size) - low).cast(arrow_schema).to_batches(10_000)
                        at += size
                return
            source = part.path.rsplit("/", 1)[-1]
            con = self.sqlite(part.path)
            try:
                rows = con.execute(f"SELECT {', '.join(names[1:])} FROM raw_logs WHERE rowid > ? AND rowid <= ?", (part.first, part.last))
                while some := rows.fetchmany(10_000):
                    columns = [[source] * len(some), *zip(*some)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)
            finally:
                con.close()

    class GrowingLogs(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in names)

        def streamReader(self, schema):
            return Reader(self.options)

    return GrowingLogs


def follow_edge_logs(spark: SparkSession, path: str, start=EPOCH_START, part_rows: int = PART_ROWS) -> DataFrame:
    """Stream of the rows of growing log files with received_at > start, as ``scan_edge_logs`` returns them."""
    spark.dataSource.register(_growing_logs_source())
    rows = spark.readStream.format(FORMAT).option("path", path).option("part_rows", part_rows).load()
    rows = rows.withColumn("received_at", parse_instant(F.col("received_at"), lenient=True))
    return restrict_range(rows.select(*EDGE_LOG_COLUMNS), start, None)
