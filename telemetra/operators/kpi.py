"""Daily production and yield KPIs per tenant and line.

Weighings are canonical events with metric WEIGHT from pack scales (production:
total weight) or unit scales (yield: share of weights inside [lo, hi]).  They are
windowed into epoch-aligned UTC days by stream time.  The KPI job drops a
weighing once stream time for its KPI type, tenant and line has passed its
window's end plus a grace period; backfills count every weighing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.times import floor_to, truncate_millis
from telemetra.operators.scan import arrival_chunk, running_in_arrival_order
from telemetra.settings import ARRIVAL_CHUNK_MS, KPI_GRACE_MS, KPI_WINDOW_MS, YIELD_HI, YIELD_LO

PRODUCTION = "production"
YIELD = "yield"
TOTAL_WEIGHT = "total_weight"
YIELD_RATIO = "yield_ratio"

BUS_ARRIVAL = ("timestamp", "partition", "offset")
KPI_GROUP = ("kpi_type", "tenant_id", "line_id")
WINDOW_GROUP = KPI_GROUP + ("window_start", "window_end")


def assign_event_time(df: DataFrame, edge_col: str = "edge_ingest_time", broker_col: str = "timestamp") -> DataFrame:
    """Add record_time (edge time, else broker time, in whole milliseconds) and from_broker.

    Inputs without a broker column (edge history) use the edge time alone.
    """
    edge = F.col(edge_col)
    broker = F.col(broker_col) if broker_col in df.columns else F.lit(None).cast("timestamp")
    return df.withColumns({
        "record_time": truncate_millis(F.coalesce(edge, broker)),
        "from_broker": edge.isNull(),
    })


def select_weighings(events: DataFrame) -> DataFrame:
    """Scale weighings with kpi_type and record_time; other events are left out.

    Metric must be exactly WEIGHT and device type exactly PACK_SCALE
    (production) or UNIT_SCALE (yield); process is not tested.
    """
    kind = F.when(F.col("device_type") == "PACK_SCALE", F.lit(PRODUCTION)).when(
        F.col("device_type") == "UNIT_SCALE", F.lit(YIELD)
    )
    weighings = events.filter((F.col("metric") == "WEIGHT") & F.col("device_type").isin("PACK_SCALE", "UNIT_SCALE"))
    return assign_event_time(weighings.withColumn("kpi_type", kind))


def tumbling_window(df: DataFrame, size_ms: int = KPI_WINDOW_MS, time_col: str = "record_time") -> DataFrame:
    """Add window_start and window_end of the half-open, epoch-aligned window of the row."""
    start = floor_to(F.col(time_col), size_ms)
    return df.withColumns({
        "window_start": start,
        "window_end": F.timestamp_micros(F.unix_micros(start) + F.lit(size_ms * 1000)),
    })


def drop_late(
    windowed: DataFrame,
    grace_ms: int = KPI_GRACE_MS,
    order: Sequence[str] = BUS_ARRIVAL,
    chunk_ms: int = ARRIVAL_CHUNK_MS,
    clock: Sequence[str] = KPI_GROUP,
) -> DataFrame:
    """Add stream_time and kept: a row is dropped once window_end + grace <= stream_time.

    Stream time at a row is the largest record_time of its KPI type, tenant and
    line up to and including the row in arrival order; dropped rows advance it too.
    ``clock`` names the columns of rows that share a stream time; with none, all rows do,
    as under one watermark.
    """
    d = running_in_arrival_order(
        windowed, clock, order, arrival_chunk(order[0], chunk_ms),
        {"stream_time": ("max", F.col("record_time"))}, materialize=True,
    )
    late = F.unix_micros("window_end") + F.lit(grace_ms * 1000) <= F.unix_micros("stream_time")
    return d.withColumn("kept", ~late)


def _in_range(value: Column, lo: float, hi: float) -> Column:
    return (value >= F.lit(lo)) & (value <= F.lit(hi))


def window_measures(lo: float = YIELD_LO, hi: float = YIELD_HI, value: Column | None = None) -> list[Column]:
    """What both KPIs need of a window's weighings (by default of ``value_num``); partial results add up."""
    v = F.col("value_num") if value is None else value
    return [F.sum(v).alias("total"), F.count_if(_in_range(v, lo, hi)).alias("ok"), F.count(v).alias("n")]


def window_aggregates(weighings: DataFrame, lo: float = YIELD_LO, hi: float = YIELD_HI) -> DataFrame:
    """One partial-then-final aggregate for both KPIs: total, ok and non-null counts per window."""
    return weighings.groupBy(*WINDOW_GROUP).agg(*window_measures(lo, hi))


def closing_aggregates(weighings: DataFrame, grace: str, lo: float = YIELD_LO, hi: float = YIELD_HI) -> DataFrame:
    """``window_aggregates`` of a stream, whose windows close: later weighings no longer count.

    A window closes, and leaves the state, once stream time has passed its end by ``grace``.
    """
    day = F.window("record_time", f"{KPI_WINDOW_MS} milliseconds")
    timed = weighings.withWatermark("record_time", grace)
    agg = timed.groupBy(*KPI_GROUP, day.alias("window")).agg(*window_measures(lo, hi))
    return agg.select("*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")).drop("window")


def kpi_value(kind: Column, total: Column, ok: Column, n: Column) -> Column:
    ratio = F.when(n > 0, ok.cast("double") / n.cast("double")).otherwise(F.lit(0.0))
    return F.when(kind == PRODUCTION, F.coalesce(total, F.lit(0.0))).otherwise(ratio)


def daily_kpis(weighings: DataFrame, lo: float = YIELD_LO, hi: float = YIELD_HI) -> DataFrame:
    """KPI value per KPI type, tenant, line and window from windowed weighings."""
    return kpis_of(window_aggregates(weighings, lo, hi))


def kpis_of(aggregates: DataFrame, *keep: str) -> DataFrame:
    """KPI rows from the aggregates of each window, with the columns ``keep``."""
    return aggregates.select(
        "tenant_id", "line_id", "kpi_type",
        F.when(F.col("kpi_type") == PRODUCTION, F.lit(TOTAL_WEIGHT)).otherwise(F.lit(YIELD_RATIO)).alias("kpi_key"),
        "window_start", "window_end",
        kpi_value(F.col("kpi_type"), F.col("total"), F.col("ok"), F.col("n")).alias("value_num"),
        *keep,
    )


def production_kpi(weighings: DataFrame) -> DataFrame:
    """Total pack-scale weight per tenant, line and window; nulls skipped, all-null gives 0.0."""
    agg = window_aggregates(weighings.filter(F.col("kpi_type") == PRODUCTION))
    return agg.select("tenant_id", "line_id", "window_start", "window_end",
                      F.coalesce(F.col("total"), F.lit(0.0)).alias("total_weight"))


def yield_kpi(weighings: DataFrame, lo: float = YIELD_LO, hi: float = YIELD_HI) -> DataFrame:
    """Share of unit-scale weights in [lo, hi] per tenant, line and window; NaN counts as outside."""
    agg = window_aggregates(weighings.filter(F.col("kpi_type") == YIELD), lo, hi)
    return agg.select(
        "tenant_id", "line_id", "window_start", "window_end",
        F.col("ok"), (F.col("n") - F.col("ok")).alias("no"),
        kpi_value(F.lit(YIELD), F.col("total"), F.col("ok"), F.col("n")).alias("yield_ratio"),
    )


def to_kpi_events(kpis: DataFrame, snapshot_time: Column | None = None) -> DataFrame:
    """KPI event rows (kpi_type, kpi_key, value_num and window bounds) stamped with snapshot_time."""
    stamp = snapshot_time if snapshot_time is not None else F.current_timestamp()
    return kpis.select(
        stamp.cast("timestamp").alias("snapshot_time"),
        "tenant_id", "line_id", "kpi_type", "kpi_key", "value_num",
        F.lit(None).cast("string").alias("value_text"),
        F.lit(None).cast("boolean").alias("value_bool"),
        "window_start", "window_end",
    )


def kpi_events_from(production: DataFrame, yields: DataFrame, snapshot_time: Column | None = None) -> DataFrame:
    """KPI events from the production_kpi and yield_kpi tables."""
    p = production.select("tenant_id", "line_id", F.lit(PRODUCTION).alias("kpi_type"),
                          F.lit(TOTAL_WEIGHT).alias("kpi_key"), "window_start", "window_end",
                          F.col("total_weight").alias("value_num"))
    y = yields.select("tenant_id", "line_id", F.lit(YIELD).alias("kpi_type"),
                      F.lit(YIELD_RATIO).alias("kpi_key"), "window_start", "window_end",
                      F.col("yield_ratio").alias("value_num"))
    return to_kpi_events(p.unionByName(y), snapshot_time)


def running_kpis(
    kept: DataFrame,
    order: Sequence[str] = BUS_ARRIVAL,
    lo: float = YIELD_LO,
    hi: float = YIELD_HI,
    chunk_ms: int = ARRIVAL_CHUNK_MS,
) -> DataFrame:
    """Add value_num_running: the window's KPI after this weighing and all earlier ones."""
    v = F.col("value_num")
    d = running_in_arrival_order(
        kept.withColumnRenamed("value_num", "_weight").withColumn("value_num", F.col("_weight")),
        KPI_GROUP + ("window_start",), order, arrival_chunk(order[0], chunk_ms),
        {
            "_run_total": ("sum", v),
            "_run_ok": ("sum", F.when(_in_range(v, lo, hi), 1).otherwise(0)),
            "_run_n": ("sum", F.when(v.isNotNull(), 1).otherwise(0)),
        },
        materialize=True,
    )
    value = kpi_value(F.col("kpi_type"), F.col("_run_total"), F.col("_run_ok"), F.col("_run_n"))
    return d.withColumn("value_num_running", value).drop("_run_total", "_run_ok", "_run_n", "_weight")


def watermark_effect(windowed: DataFrame, grace_ms: int = KPI_GRACE_MS, order: Sequence[str] = BUS_ARRIVAL) -> DataFrame:
    """Per window: the weighings, KPI value and counts under exact closing and under one watermark for all.

    The exact side closes a window by the stream time of its own KPI type, tenant and line.  The other
    replays the weighings in arrival order under a single watermark, which a busy line can advance for
    all others.  A side that keeps no weighing has no value.
    """
    sides = {"batch": KPI_GROUP, "stream": ()}
    for side, clock in sides.items():
        windowed = drop_late(windowed, grace_ms, order, clock=clock).withColumnRenamed("kept", side).drop("stream_time")
    kept = lambda side: F.count_if(side).alias(f"{side}_kept")
    sums = lambda side: F.struct(*window_measures(value=F.when(F.col(side), F.col("value_num")))).alias(side)
    agg = windowed.groupBy(*KPI_GROUP, "window_start").agg(F.count("*").alias("weighings"), *map(kept, sides), *map(sums, sides))
    value = lambda s: F.when(F.col(f"{s}_kept") > 0, kpi_value(F.col("kpi_type"), F.col(f"{s}.total"), F.col(f"{s}.ok"), F.col(f"{s}.n")))
    return agg.select(
        "tenant_id", "line_id", "kpi_type", "window_start", "weighings", "batch_kept", "stream_kept",
        (F.col("stream_kept") - F.col("batch_kept")).alias("extra"), *[value(s).alias(f"{s}_value") for s in sides],
    )
