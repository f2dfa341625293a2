"""Small DataFrames built by the tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=UTC)

MESSAGE_DDL = "key string, value string, topic string, `partition` int, `offset` bigint, `timestamp` timestamp"


def at(minutes: float = 0.0, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(minutes=minutes)


def iso(ts: dt.datetime) -> str:
    return ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def uplink(dev_eui="a840000000000001", f_cnt=1, time=None, data=None, value=None, **extra) -> str:
    """An uplink payload as the devices send it (made up for the test)."""
    body = {"deviceInfo": {"deviceName": "dev-1", "devEui": dev_eui}, "fCnt": f_cnt}
    if time is not None:
        body["time"] = time
    if data is not None:
        body["data"] = data
    if value is not None:
        body["value"] = value
    body.update(extra)
    return json.dumps(body)


def envelope(received_at="2026-03-02T10:00:00Z", payload=None, tenant="F01", line="L01", process="QC",
             device_type="UNIT_SCALE", metric="WEIGHT") -> str:
    """A raw envelope as the edge publisher writes it (made up for the test)."""
    return json.dumps({"received_at": received_at, "tenant_id": tenant, "line_id": line, "process": process,
                       "device_type": device_type, "metric": metric, "payload": payload})


def messages(spark, values, topic="sensor.scale.raw", start=T0):
    rows = [("k", v, topic, 0, i, start + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_DDL)
