"""Topic messages written as Parquet, one folder per topic and batch.

A message table has the columns topic, key and value (plus any extra columns).
Writing batch ``b`` replaces ``<target>/batch=<b>/`` entirely, so replaying a
batch id adds nothing.  A Kafka cluster takes the same DataFrame through
``write_to_kafka`` (the connector is not part of this package).

A task keeps a file open for each of its topics, up to ``OPEN_TOPICS``.  With one
file at a time it would have to sort all its rows by topic first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files that a task writes at once; rows of further topics are sorted.
OPEN_TOPICS = 8
#: Bytes that an open file may hold in memory.
HELD_BYTES = 16 * 1024 * 1024
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_topics(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, str(OPEN_TOPICS))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def batch_folder(target: str, batch_id: int | str) -> str:
    return os.path.join(target, f"batch={batch_id}")


def write_messages(messages: DataFrame, target: str, batch_id: int | str, drop_unrouted: bool = True) -> DataFrame:
    """Write messages by topic; return the ones without a topic, which have no destination.

    With ``drop_unrouted`` off, messages without a topic are kept under the
    null-topic partition instead, so nothing is lost.
    """
    routed = messages.filter(F.col("topic").isNotNull()) if drop_unrouted else messages
    with _open_topics(messages.sparkSession):
        files = routed.write.mode("overwrite").partitionBy("topic").option("parquet.block.size", HELD_BYTES)
        files.parquet(batch_folder(target, batch_id))
    return messages.filter(F.col("topic").isNull())


def read_written(spark: SparkSession, target: str) -> DataFrame:
    """Every message written under ``target``, all batches."""
    return spark.read.parquet(target).drop("batch")


def write_to_kafka(messages: DataFrame, servers: str) -> None:
    """Send topic, key and value to Kafka (needs the spark-sql-kafka connector on the classpath)."""
    messages.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()
