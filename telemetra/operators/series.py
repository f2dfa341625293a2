"""Readings as time series: hourly rows, outliers, line runs, and what a line's machines reported.

Input are canonical events with their bus position.  Every result counts redelivered events, and none
depends on the order in which events arrive, except that later arrivals win ties of time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.identity import source_id
from telemetra.functions.times import floor_to
from telemetra.operators.kpi import BUS_ARRIVAL, assign_event_time, select_weighings
from telemetra.operators.route import route_events
from telemetra.operators.scan import arrival_chunk, running_in_arrival_order
from telemetra.settings import ARRIVAL_CHUNK_MS

POSITION = ("topic", "partition", "offset")
HOUR_MS = 60 * 60 * 1000
LINE_GAP_MS = 30 * 60 * 1000
#: Makes the median distance from the median comparable with a standard deviation.
MAD_SCALE = 0.6745
OUTLIER_LIMIT = 3.5
CONTEXT_METRICS = {"oil_temp": "OIL_TEMP", "seal_temp": "SEAL_TEMP", "rpm": "RPM"}
ROUTING_FIELDS = ("tenant_id", "line_id", "process", "device_type")


def with_reading(events: DataFrame) -> DataFrame:
    """Events whose reading is a number."""
    return events.where(F.col("value_num").isNotNull() & ~F.isnan("value_num"))


def hourly_readings(events: DataFrame) -> DataFrame:
    """One row per series and full UTC hour with readings: their number, range, mean and last value."""
    timed = assign_event_time(with_reading(events))
    value = F.col("value_num")
    return timed.groupBy("source_id", floor_to(F.col("record_time"), HOUR_MS).alias("hour")).agg(
        F.count("*").alias("readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.max_by(value, F.struct("record_time", *BUS_ARRIVAL)).alias("last_value"),
    )


def reading_outliers(events: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Readings further from their series' median than ``limit`` scaled median distances.

    Where half of a series or more equals its median, every other value is an outlier without a score.
    Medians are exact and taken over counted values, so a task holds the distinct values of a series,
    which a sensor's resolution bounds, and not its readings.
    """
    readings = with_reading(events).select(*POSITION, "source_id", "value_num")
    counted = readings.groupBy("source_id", "value_num").agg(F.count("*").alias("n"))
    median = counted.groupBy("source_id").agg(F.percentile("value_num", F.lit(0.5), F.col("n")).alias("median"))
    away = F.abs(F.col("value_num") - F.col("median"))
    apart = _with_series(counted, median).withColumn("away", away)
    spread = apart.groupBy("source_id").agg(
        F.first("median").alias("median"), F.percentile("away", F.lit(0.5), F.col("n")).alias("mad")
    )
    scored = _with_series(readings, spread).withColumn("score", F.when(F.col("mad") > 0, MAD_SCALE * away / F.col("mad")))
    return scored.where((F.col("score") > limit) | ((F.col("mad") == 0) & (away > 0)))


def _with_series(rows: DataFrame, series: DataFrame) -> DataFrame:
    """``rows`` with the columns of their series; a null source id is a series too."""
    named = series.withColumnRenamed("source_id", "_series")
    return rows.join(named, rows.source_id.eqNullSafe(named._series)).drop("_series")


def line_runs(events: DataFrame, gap_ms: int = LINE_GAP_MS) -> DataFrame:
    """Periods in which a line's weighings follow each other by at most ``gap_ms``, and the pause before each.

    Weighings of one ``gap_ms`` long stretch always belong together, so they are counted first and only
    one row per line and stretch is put in order.
    """
    time = F.unix_millis("record_time")
    stretches = select_weighings(events).groupBy("tenant_id", "line_id", F.floor(time / gap_ms).alias("stretch")).agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count("*").alias("n")
    )
    line = Window.partitionBy("tenant_id", "line_id").orderBy("stretch")
    pause = F.col("start") - F.lag("end").over(line)
    begins = stretches.withColumn("pause", pause).withColumn("begins", F.col("pause").isNull() | (F.col("pause") > gap_ms))
    runs = begins.withColumn("run", F.sum(F.col("begins").cast("long")).over(line))
    return runs.groupBy("tenant_id", "line_id", "run").agg(
        F.timestamp_millis(F.min("start")).alias("run_start"),
        F.timestamp_millis(F.max("end")).alias("run_end"),
        F.sum("n").alias("weighings"),
        F.max(F.when(F.col("begins"), F.col("pause"))).alias("idle_ms"),
    ).drop("run")


def weighing_context(events: DataFrame, chunk_ms: int = ARRIVAL_CHUNK_MS) -> DataFrame:
    """Each weighing with the last oil temperature, seal temperature and mixer speed of its line.

    Readings of the same millisecond count as earlier.  Weighings without a tenant or line have no context.
    """
    weighings = select_weighings(events).select(
        *POSITION, "timestamp", "tenant_id", "line_id", "metric", "record_time", "value_num", "kpi_type"
    )
    readings = assign_event_time(with_reading(events)).where(
        F.col("metric").isin(*CONTEXT_METRICS.values()) & F.col("tenant_id").isNotNull() & F.col("line_id").isNotNull()
    ).select(*weighings.columns[:-1], F.lit(None).cast("string").alias("kpi_type"))
    both = readings.unionByName(weighings).withColumn("weighs", F.col("kpi_type").isNotNull())
    reading = F.struct("record_time", *BUS_ARRIVAL, "value_num")
    last = {name: ("max", F.when(~F.col("weighs") & (F.col("metric") == metric), reading))
            for name, metric in CONTEXT_METRICS.items()}
    seen = running_in_arrival_order(
        both, ("tenant_id", "line_id"), ("record_time", "weighs", *BUS_ARRIVAL), arrival_chunk("record_time", chunk_ms), last
    )
    context = [c for name in CONTEXT_METRICS
               for c in (F.col(f"{name}.value_num").alias(name), F.col(f"{name}.record_time").alias(f"{name}_time"))]
    return seen.where("weighs").select(*POSITION, "tenant_id", "line_id", "kpi_type", "record_time", "value_num", *context)


def _missing(value: Column) -> Column:
    return value.isNull() | (F.trim(value) == "") | (value == "null")


def usual_routing(events: DataFrame) -> DataFrame:
    """The most frequent value of each routing field, one row per device; missing values do not count."""
    known = events.where(F.col("dev_eui") != "")
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ROUTING_FIELDS]))
    values = known.select("dev_eui", fields.alias("f")).select("dev_eui", "f.*").where(~_missing(F.col("value")))
    counted = values.groupBy("dev_eui", "field", "value").agg(F.count("*").alias("n"))
    order = F.struct(-F.col("n"), F.col("value"))
    return counted.groupBy("dev_eui").agg(
        *[F.min_by("value", F.when(F.col("field") == f, order)).alias(f"usual_{f}") for f in ROUTING_FIELDS]
    )


def with_usual_routing(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """``rows`` with repaired routing fields, and ``repaired``, which tells whether any of them changed.

    A field takes the device's usual value where it is missing, or differs from that value only in case or
    outer spaces.
    """
    plain = lambda c: F.lower(F.trim(c))
    fixed = {}
    for f in ROUTING_FIELDS:
        own, common = F.col(f), F.col(f"usual_{f}")
        fixed[f] = F.when(common.isNotNull() & (_missing(own) | (plain(own) == plain(common))), common).otherwise(own)
    changed = reduce(lambda a, b: a | b, [~F.col(f).eqNullSafe(c) for f, c in fixed.items()])
    return rows.join(usual, "dev_eui", "left").withColumns({"repaired": changed, **fixed})


def repaired_routing(events: DataFrame) -> DataFrame:
    """Events with tenant, line, process and device type filled or corrected from their device's other events.

    ``source_id`` and ``target`` follow from the repaired fields.
    """
    repaired = with_usual_routing(events, usual_routing(events))
    ids = source_id(*[F.col(f) for f in ROUTING_FIELDS], F.col("metric"))
    return route_events(repaired.withColumn("source_id", ids)).select(
        *POSITION, *ROUTING_FIELDS, "repaired", "source_id", "target"
    )
