"""KPI aggregates, lateness and running values on small weighings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators.kpi import daily_kpis, drop_late, running_kpis, tumbling_window
from tests.helpers import T0

DDL = "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, kpi_type string, tenant_id string, " \
      "line_id string, value_num double, record_time timestamp"
DAY1 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def weighings(spark, kind, values, times=None):
    rows = []
    for i, v in enumerate(values):
        t = times[i] if times else DAY1 + dt.timedelta(hours=1, minutes=i)
        rows.append(("sensor.parsed", 0, i, T0 + dt.timedelta(seconds=i), kind, "F01", None, v, t))
    return spark.createDataFrame(rows, DDL)


def kpi(spark, kind, values):
    return daily_kpis(tumbling_window(weighings(spark, kind, values))).collect()[0]["value_num"]


def test_production(spark):
    assert kpi(spark, "production", [100.5, None, 200.0, -0.5]) == pytest.approx(300.0)
    assert kpi(spark, "production", [None]) == 0.0


def test_yield(spark):
    assert kpi(spark, "yield", [12.99, 13.0, 14.0, 15.0, 15.01, None]) == pytest.approx(0.6)
    assert kpi(spark, "yield", [14.0, float("nan")]) == pytest.approx(0.5)
    assert kpi(spark, "yield", [None]) == 0.0


def test_window_is_half_open_utc_day(spark):
    w = tumbling_window(weighings(spark, "yield", [1.0, 2.0], [DAY1, DAY1 - dt.timedelta(microseconds=1)]))
    starts = [r["window_start"] for r in w.orderBy("offset").collect()]
    assert starts == [dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 1)]


def test_drop_late_example(spark):
    day2 = DAY1 + dt.timedelta(days=1)
    times = [DAY1 + dt.timedelta(hours=10), day2 + dt.timedelta(minutes=1), DAY1 + dt.timedelta(hours=5),
             day2 + dt.timedelta(minutes=2), DAY1 + dt.timedelta(hours=23, minutes=59),
             DAY1 + dt.timedelta(hours=23, minutes=59)]
    df = tumbling_window(weighings(spark, "production", [1.0, 10.0, 2.0, 20.0, 4.0, 8.0], times))
    marked = drop_late(df).orderBy("offset").collect()
    assert [r["kept"] for r in marked] == [True, True, True, True, False, False]
    kept = drop_late(df).filter("kept")
    day1 = daily_kpis(kept).filter(F.col("window_start") == F.lit(DAY1).cast("timestamp")).collect()
    assert day1[0]["value_num"] == 3.0


def test_running_ends_at_final(spark):
    df = drop_late(tumbling_window(weighings(spark, "yield", [14.0, 12.0, None, 13.5])))
    run = running_kpis(df.filter("kept")).orderBy("offset").collect()
    assert [r["value_num_running"] for r in run] == [1.0, 0.5, 0.5, pytest.approx(2 / 3)]
