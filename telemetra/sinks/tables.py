"""Serving tables stored as Parquet folders partitioned by UTC day.

Rows carry their message position (topic, partition, offset) or another key,
which makes loads idempotent: rows whose key is already in the table are left
out, and only the days a batch touches are read to find them.  Micro-batches of
a stream are stored under their batch id instead, so that a repeated one
replaces its own rows without reading the table.

Each task writes few days: rows are rebalanced by day before they are written,
where adaptive execution splits large days and puts small ones together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.times import utc_date

DAY, BATCH = "day", "batch"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path's own file system, local or shared, holds rows written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    return any(not f.getPath().getName().startswith((".", "_")) for f in files.listStatus(folder))


def with_day(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC day partition column from a timestamp column."""
    return rows.withColumn(DAY, utc_date(F.col(time_col)))


def append_new(rows: DataFrame, path: str, key: Sequence[str], time_col: str) -> None:
    """Append rows whose key is not yet in the table at ``path``, partitioned by day.

    The existing keys are read only from the days present in ``rows`` (partition
    pruning on the day column), so a replayed batch, or a batch holding records
    loaded before, adds no rows.
    """
    spark = rows.sparkSession
    rows = with_day(rows, time_col)
    if table_exists(spark, path):
        days = rows.select(F.col(DAY).alias("touched")).distinct()
        stored = spark.read.parquet(path)
        # Rows without a time stand in a partition of their own, which a null-safe match finds again.
        existing = stored.join(days, stored[DAY].eqNullSafe(days.touched), "left_semi").select(*key).distinct()
        cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(existing[k]) for k in key])
        rows = rows.join(existing, cond, "left_anti")
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)


def store_batch(rows: DataFrame, path: str, batch_id: int, time_col: str) -> None:
    """Store the rows of one micro-batch, in place of what an earlier try of the same batch stored."""
    rows = with_day(rows, time_col).hint("rebalance", DAY).withColumn(BATCH, F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(path)


def stored_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """These columns of the table at ``path``, also where it holds no rows."""
    return spark.read.schema(schema).parquet(path)


def stored_rows(path: str, like: DataFrame) -> DataFrame:
    """The rows of the table at ``path`` with the columns of ``like``, also where it holds none."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(like.columns)


def replace_days(rows: DataFrame, path: str, time_col: str) -> None:
    """Replace the day partitions present in ``rows``; other days stay as they are."""
    rows = with_day(rows, time_col).hint("rebalance", DAY)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def clear_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Empty the partitions of these days (column ``day``) of the table at ``path``; one small write each."""
    table = spark.read.parquet(path)
    for row in table.select(DAY).distinct().join(days, DAY, "left_semi").collect():
        table.limit(0).drop(DAY).write.mode("overwrite").parquet(f"{path}/{DAY}={row.day}")


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC in batches, from at most ``partitions`` connections.

    Idempotence comes from the position columns: give the table a unique key
    on them, or load through ``append_new`` first and copy new days.
    """
    if partitions:
        rows = rows.coalesce(partitions)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    rows.write.mode("append").jdbc(url, table, properties=props)
