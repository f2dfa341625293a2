"""The live KPI job with exact closing of windows, for any split into micro-batches.

Each KPI type, tenant and line has a clock of its own: the largest time among its weighings so far.  A
weighing counts unless that clock has passed the end of its day plus the grace period.  A micro-batch
starts from the clocks and the open windows that the batch before left, and stores both under its own
id.  These tables have a row for each clock and open window only, while the weighings of a batch are
scanned and added up by many tasks, also those of one busy line.

Layout under ``run_dir``: ``clocks/batch=<id>``, ``windows/batch=<id>`` (open windows, and those that
closed in this batch), ``aside/batch=<id>`` (unreadable records) and ``topics``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.encode import kpi_json
from telemetra.functions.identity import kpi_message_key
from telemetra.operators.kpi import KPI_GROUP, WINDOW_GROUP, drop_late, kpis_of, select_weighings, to_kpi_events, tumbling_window, window_measures
from telemetra.settings import KPI_GRACE_MS, KPI_TOPIC
from telemetra.sinks.messages import batch_folder, write_messages
from telemetra.sources.topics import read_parsed_events
from telemetra.streaming.runner import run_each_batch

_GROUP = "kpi_type string, tenant_id string, line_id string"
CLOCKS = f"{_GROUP}, clock timestamp"
WINDOWS = (
    f"{_GROUP}, window_start timestamp, window_end timestamp, total double, ok long, n long, weighings long, "
    "changed boolean, closed boolean"
)


def _left_by(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that a batch left; empty before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(path, batch_id))


def _name(df: DataFrame) -> DataFrame:
    """``df`` with one text for its KPI type, tenant and line, nulls included."""
    return df.withColumn("group", F.to_json(F.struct(*KPI_GROUP)))


def count_batch(messages: DataFrame, batch_id: int, run_dir: str, grace_ms: int = KPI_GRACE_MS) -> None:
    """Count the weighings of one micro-batch and publish the KPIs that they change."""
    spark = messages.sparkSession
    clocks_path, windows_path = os.path.join(run_dir, "clocks"), os.path.join(run_dir, "windows")
    events, aside = read_parsed_events(messages)
    aside.write.mode("overwrite").parquet(batch_folder(os.path.join(run_dir, "aside"), batch_id))
    marked = drop_late(tumbling_window(select_weighings(events)), grace_ms).persist()

    before = _left_by(spark, clocks_path, batch_id - 1, CLOCKS)
    reached = marked.groupBy(*KPI_GROUP).agg(F.max("record_time").alias("clock"))
    clocks = before.unionByName(reached).groupBy(*KPI_GROUP).agg(F.max("clock").alias("clock"))
    clocks.coalesce(1).write.mode("overwrite").parquet(batch_folder(clocks_path, batch_id))

    closed_by = lambda time: F.unix_micros("window_end") + F.lit(grace_ms * 1000) <= F.unix_micros(time)
    earlier = _name(before).select("group", F.col("clock").alias("earlier"))
    counted = _name(marked).join(earlier, "group", "left").where(F.col("kept") & ~F.coalesce(closed_by("earlier"), F.lit(False)))
    fresh = counted.groupBy(*WINDOW_GROUP).agg(*window_measures(), F.count("*").alias("weighings")).withColumn("changed", F.lit(True))
    still_open = _left_by(spark, windows_path, batch_id - 1, WINDOWS).where("NOT closed").withColumn("changed", F.lit(False))
    sums = [F.sum(c).alias(c) for c in ("total", "ok", "n", "weighings")]
    windows = still_open.select(fresh.columns).unionByName(fresh).groupBy(*WINDOW_GROUP).agg(*sums, F.max("changed").alias("changed"))
    now = _name(_left_by(spark, clocks_path, batch_id, CLOCKS)).select("group", "clock")
    windows = _name(windows).join(now, "group").withColumn("closed", closed_by("clock")).drop("group", "clock")
    windows.coalesce(1).write.mode("overwrite").parquet(batch_folder(windows_path, batch_id))
    marked.unpersist()

    changed = to_kpi_events(kpis_of(_left_by(spark, windows_path, batch_id, WINDOWS).where("changed")))
    key = kpi_message_key(F.col("tenant_id"), F.col("line_id")).alias("key")
    write_messages(changed.select(F.lit(KPI_TOPIC).alias("topic"), key, kpi_json().alias("value")), os.path.join(run_dir, "topics"), batch_id)


def run_live_kpis(messages: DataFrame, run_dir: str, grace_ms: int = KPI_GRACE_MS) -> None:
    """Count everything that the stream of bus records holds now, from where the last run stopped."""
    run_each_batch(messages, run_dir, lambda batch, batch_id: count_batch(batch, batch_id, run_dir, grace_ms))


def live_values(spark: SparkSession, run_dir: str) -> DataFrame:
    """The last value of every window, how many weighings it counts, and whether it is closed."""
    stored = spark.read.schema(f"{WINDOWS}, batch long").parquet(os.path.join(run_dir, "windows"))
    last = stored.groupBy(*WINDOW_GROUP).agg(F.max(F.struct("batch", "total", "ok", "n", "weighings", "closed")).alias("last"))
    last = last.select(*WINDOW_GROUP, "last.*")
    return kpis_of(last, "weighings", "closed").drop("kpi_key")
