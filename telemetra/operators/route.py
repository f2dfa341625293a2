"""Routing of bus records to serving tables, and the rows each table receives.

Sensor events go to ``raw.sensor_env`` when process is exactly ENV, to
``raw.sensor_scale`` when exactly QC, and to ``raw.machine`` otherwise (null and
any other text included).  KPI events go to ``derived.kpi``.  Every row keeps its
message position (topic, partition, offset), which makes loading idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schemas import SHARED_SERVING_COLUMNS

ENV, SCALE, MACHINE, KPI = "env", "scale", "machine", "kpi"
POSITION = ("topic", "partition", "offset")


def sensor_target(process: Column) -> Column:
    return F.when(process == "ENV", F.lit(ENV)).when(process == "QC", F.lit(SCALE)).otherwise(F.lit(MACHINE))


def route_events(events: DataFrame) -> DataFrame:
    """Add target (env, scale or machine) to canonical events."""
    return events.withColumn("target", sensor_target(F.col("process")))


def env_rows(routed: DataFrame, keep=POSITION) -> DataFrame:
    """Rows of raw.sensor_env: frame fields kept, value_num not stored."""
    return routed.filter(F.col("target") == ENV).select(
        *keep, *SHARED_SERVING_COLUMNS, "temperature", "humidity", "battery_mv", "battery_status", "source_id"
    )


def scale_rows(routed: DataFrame, keep=POSITION) -> DataFrame:
    """Rows of raw.sensor_scale: value_num stored as weight (null and NaN kept)."""
    return routed.filter(F.col("target") == SCALE).select(
        *keep, *SHARED_SERVING_COLUMNS, F.col("value_num").alias("weight"), "source_id"
    )


def machine_rows(routed: DataFrame, keep=POSITION) -> DataFrame:
    """Rows of raw.machine: value_num stored as value, value_bool kept."""
    return routed.filter(F.col("target") == MACHINE).select(
        *keep, *SHARED_SERVING_COLUMNS, F.col("value_num").alias("value"), "value_bool", "source_id"
    )


def kpi_rows(kpi_events: DataFrame, keep=POSITION) -> DataFrame:
    """Rows of derived.kpi: one per update, numeric value only, window bounds optional."""
    return kpi_events.select(
        *keep, "snapshot_time", "tenant_id", "line_id", "kpi_type", "kpi_key", "value_num",
        "window_start", "window_end",
    )
