"""Publishing of edge log files that grow, arrive late and are collected again.

Each pass reads the files whose size or modification time is new since they were last read, however old
they are, and publishes the rows that no earlier pass published.  A pass that stops halfway is simply
repeated: published rows are found again by file and id.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.settings import EPOCH_START
from telemetra.sinks.tables import append_new, table_exists
from telemetra.sources import edge_logs as edge

FILE_VERSION = ("path", "modificationTime", "length")
ROW = ("source_file", "id")
#: Stands for a file version that was read to its end.
WHOLE = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def messages_path(out: str) -> str:
    return os.path.join(out, "messages")


def publish_changes(spark: SparkSession, edge_path: str, out: str, start=EPOCH_START, cutoff=None) -> int:
    """Publish new rows with start < received_at <= cutoff under ``out``; return how many files were read.

    With a cutoff this is a backfill.  It records how far each file was read, and the next pass goes on
    from there.  Rows without a topic have no destination and are kept in a table beside the messages.
    """
    progress = os.path.join(out, "progress")
    files = spark.read.format("binaryFile").load(edge_path).select(*FILE_VERSION)
    if table_exists(spark, progress):
        reached = spark.read.parquet(progress).groupBy(*FILE_VERSION).agg(F.max("reached").alias("reached"))
        files = files.join(reached, list(FILE_VERSION), "left")
    else:
        files = files.withColumn("reached", F.lit(None).cast("timestamp"))
    until = F.to_timestamp(F.lit((edge._instant(cutoff) if cutoff else WHOLE).isoformat()))
    todo = files.where(F.col("reached").isNull() | (F.col("reached") < until))
    # One row a file, as in Spark's own listing of the folder.
    listed = todo.select(*FILE_VERSION, F.date_format(F.to_utc_timestamp("reached", F.current_timezone()),
                                                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("reached")).collect()
    by_start: dict = {}
    for file in listed:
        by_start.setdefault(file.reached or start, []).append(file.path)
    for since, paths in by_start.items():
        _publish(edge.scan_edge_logs(spark, paths, since, cutoff), out)
    if listed:
        done = spark.createDataFrame([tuple(f)[:3] for f in listed], todo.select(*FILE_VERSION).schema)
        done.withColumn("reached", until).write.mode("append").parquet(progress)
    return len(listed)


def _publish(rows: DataFrame, out: str) -> None:
    messages = edge.to_messages(rows.dropDuplicates(ROW))
    append_new(messages.where("topic is not null"), messages_path(out), ROW, "received_at")
    append_new(messages.where("topic is null"), os.path.join(out, "without-topic"), ROW, "received_at")


def published(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(messages_path(out)).select(*ROW, "received_at", "topic", "key", "value")
