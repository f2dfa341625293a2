"""Daily KPIs that later arrivals revise, from partial sums that are stored once.

Records are merged by the UTC day on which the broker received them.  For each such batch, every window
that it touches gets one row of partial sums.  Later batches add their own rows and never read earlier
records again, and a batch that is merged once more replaces its rows.  Running sums over these few
rows give the value of each window after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.times import floor_to, utc_date
from telemetra.operators.kpi import WINDOW_GROUP, kpis_of, window_measures
from telemetra.plans.kpi_job import windowed_weighings
from telemetra.settings import KPI_WINDOW_MS
from telemetra.sinks.tables import replace_days

PARTIAL_SUMS = (
    "kpi_type string, tenant_id string, line_id string, window_start timestamp, window_end timestamp, batch_start timestamp, "
    "total double, ok long, n long, added long"
)


def merge_batches(events: DataFrame, path: str) -> None:
    """Store the partial sums of whole batches of canonical events in the table at ``path``."""
    weighings = windowed_weighings(events).withColumn("batch_start", floor_to(F.col("timestamp"), KPI_WINDOW_MS))
    sums = weighings.groupBy(*WINDOW_GROUP, "batch_start").agg(*window_measures(), F.count("*").alias("added"))
    replace_days(sums, path, "batch_start")


def revisions(spark: SparkSession, path: str) -> DataFrame:
    """One row for each window and batch that touched it, with the value after and before that batch."""
    sums = spark.read.schema(PARTIAL_SUMS).parquet(path)
    so_far = Window.partitionBy(*WINDOW_GROUP).orderBy("batch_start")
    running = [F.sum(c).over(so_far).alias(c) for c in ("total", "ok", "n")]
    running = sums.select(*WINDOW_GROUP, "batch_start", "added", *running, F.sum("added").over(so_far).alias("weighings"))
    values = kpis_of(running, "batch_start", "added", "weighings")
    return values.select(
        "kpi_type", "tenant_id", "line_id", "window_start", utc_date(F.col("batch_start")).alias("batch_day"), "value_num",
        F.lag("value_num").over(so_far).alias("previous_value"), "added", "weighings",
    )
