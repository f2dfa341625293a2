"""Reports on single devices: where each was installed, how many uplinks it lost, and scales that weigh apart.

A device may send a large part of all records.  Its records are therefore first put together within hours,
which spread over many tasks, and only one small row per hour or period is then put in order per device.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.times import floor_to, utc_date
from telemetra.operators.kpi import BUS_ARRIVAL, assign_event_time, select_weighings, tumbling_window
from telemetra.operators.series import HOUR_MS, ROUTING_FIELDS, usual_routing, with_reading, with_usual_routing

ATTRIBUTES = (*ROUTING_FIELDS, "device_name")
SCALE_GROUP = ("tenant_id", "line_id", "kpi_type", "window_start")


def _joined_periods(rows: DataFrame, *part: str) -> DataFrame:
    """Periods of each part that follow each other with the same attributes, as one."""
    order, here = Window.partitionBy(*part).orderBy("valid_from"), F.struct(*ATTRIBUTES)
    begins = rows.withColumn("begins", ~here.eqNullSafe(F.lag(here).over(order)))
    numbered = begins.withColumn("period", F.sum(F.col("begins").cast("long")).over(order))
    return numbered.groupBy(*part, "period", *ATTRIBUTES).agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen")
    ).drop("period")


def device_history(events: DataFrame) -> DataFrame:
    """One row per device and period in which its place, kind and name stay the same.

    Routing fields are repaired first, as ``series.repaired_routing`` does.  ``valid_to`` is the start of the
    device's next period and null for its latest.  Of events in the same millisecond the last to arrive
    counts; events without a device are left out.
    """
    known = assign_event_time(events.where(F.col("dev_eui") != ""))
    last = F.max_by(F.struct(*ATTRIBUTES), F.struct(*BUS_ARRIVAL)).alias("last")
    moments = known.groupBy("dev_eui", F.col("record_time").alias("valid_from")).agg(last).select(
        "dev_eui", floor_to(F.col("valid_from"), HOUR_MS).alias("hour"), "valid_from", F.col("valid_from").alias("last_seen"), "last.*"
    )
    # The repair depends on the device and the fields alone, so whole periods can be repaired.
    hourly = with_usual_routing(_joined_periods(moments, "dev_eui", "hour").drop("hour"), usual_routing(events))
    valid_to = F.lead("valid_from").over(Window.partitionBy("dev_eui").orderBy("valid_from"))
    return _joined_periods(hourly, "dev_eui").select("dev_eui", "valid_from", valid_to.alias("valid_to"), "last_seen", *ATTRIBUTES)


def _lost(step: Column) -> Column:
    """Frames missing between two counters that are ``step`` apart; none without an earlier counter."""
    return F.greatest(step - 1, F.lit(0))


def uplink_losses(parsed: DataFrame) -> DataFrame:
    """Frames received and lost, and counter restarts, per device and UTC day of the device's time.

    Input are raw records after ``parse_uplink``.  Retransmitted frames count once, and a counter of 0, which
    also stands for an unreadable one, is left out.
    """
    device = F.translate("dev_eui", ascii_uppercase, ascii_lowercase).alias("dev_eui")
    usable = parsed.where("parse_error IS NULL AND event_time IS NOT NULL AND dev_eui <> '' AND f_cnt > 0")
    frames = usable.select(device, F.struct("event_time", F.col("f_cnt").cast("long").alias("f_cnt")).alias("frame"))
    frames = frames.withColumn("hour", floor_to(F.col("frame.event_time"), HOUR_MS))
    before = F.lag("frame").over(Window.partitionBy("dev_eui", "hour").orderBy("frame"))
    steps = frames.withColumn("before", before).withColumn("step", F.col("frame.f_cnt") - F.col("before.f_cnt"))
    step = F.col("step")
    hourly = steps.groupBy("dev_eui", "hour").agg(
        F.count_if(~F.col("frame").eqNullSafe(F.col("before"))).alias("frames"),
        F.sum(_lost(step)).alias("lost"),
        F.count_if(step < 0).alias("restarts"),
        F.min("frame").alias("first"),
        F.max("frame").alias("last"),
    )
    earlier = F.lag("last").over(Window.partitionBy("dev_eui").orderBy("hour"))
    joined = hourly.withColumn("step", F.col("first.f_cnt") - earlier["f_cnt"])
    return joined.groupBy("dev_eui", utc_date(F.col("hour")).alias("day")).agg(
        F.sum("frames").alias("frames"),
        F.sum(F.col("lost") + _lost(step)).alias("lost"),
        (F.sum("restarts") + F.count_if(step < 0)).alias("restarts"),
    )


def scale_medians(events: DataFrame) -> DataFrame:
    """Each scale's median weight of a day beside that of all other scales of its line.

    A scale's own weighings never enter its ``peer_median``.  Nor are the other scales' values gathered for
    each scale: the peers' middle place is moved up by the scale's own values below it, which gives a place
    among all values of the line, and one ordered pass over those finds the values at all such places.
    """
    weighings = tumbling_window(with_reading(select_weighings(events.where("dev_eui IS NOT NULL"))))
    counted = weighings.groupBy(*SCALE_GROUP, "dev_eui", "value_num").agg(F.count("*").alias("n"))
    own, line = Window.partitionBy(*SCALE_GROUP, "dev_eui"), Window.partitionBy(*SCALE_GROUP)
    upto = lambda w: F.sum("n").over(w.orderBy("value_num").rangeBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumns({"own_upto": upto(own), "own_all": F.sum("n").over(own)})
    placed = placed.withColumns({"upto": upto(line), "peers": F.sum("n").over(line) - F.col("own_all")})

    def place(middle: Column) -> Column:
        below = F.col("upto") - F.col("own_upto") < middle
        return F.first(middle) + F.coalesce(F.max(F.when(below, F.col("own_upto"))), F.lit(0))

    lower, upper = F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1
    scales = placed.groupBy(*SCALE_GROUP, "dev_eui").agg(
        F.first("own_all").alias("weighings"),
        F.first("peers").alias("peer_weighings"),
        F.percentile("value_num", F.lit(0.5), F.col("n")).alias("own_median"),
        F.array(place(lower), place(upper)).alias("places"),
    )
    # Sorted by place, a value stands at its first place and before the scales that look for it.
    values = placed.groupBy(*SCALE_GROUP, "value_num").agg((F.max("upto") - F.sum("n") + 1).alias("place"))
    wanted = scales.withColumn("place", F.explode("places")).drop("places").withColumn("seeks", F.lit(True))
    both = wanted.unionByName(values.withColumn("seeks", F.lit(False)), allowMissingColumns=True)
    found = F.last("value_num", ignorenulls=True).over(line.orderBy("place", "seeks").rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("found", found).where("seeks").groupBy(*SCALE_GROUP, "dev_eui").agg(
        F.first("weighings").alias("weighings"),
        F.first("peer_weighings").alias("peer_weighings"),
        F.first("own_median").alias("own_median"),
        F.avg(F.when(F.col("peer_weighings") > 0, F.col("found"))).alias("peer_median"),
    )
