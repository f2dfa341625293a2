"""Parse outcomes of raw records: envelope, uplink, counter, reading and validation.

Every message here, including the truncated and malformed ones, is made up for the test.
"""

import datetime as dt
import json

from telemetra.operators.parse import parse_raw_records, to_canonical
from tests.helpers import envelope, messages, uplink


def parsed(spark, values):
    rows = parse_raw_records(messages(spark, values)).orderBy("offset").collect()
    return rows


def test_envelope_failures(spark):
    good = uplink(time="2026-03-02T10:00:00Z")
    values = [
        None,                                              # null message
        '{"received_at": "2026-03-02T10:00:00Z", "payl',   # truncated JSON
        "plain text",
        envelope(received_at="2026-03-02T10:00:00", payload=good),   # zoneless
        envelope(received_at="2026-03-02", payload=good),            # date only
        envelope(received_at="2026-03-02T19:00:00+09:00", payload=good),
        envelope(received_at="", payload=good),
        "",
        "[]", "42", '"ok"', "null",
    ]
    rows = parsed(spark, values)
    outcome = [r["outcome"] for r in rows]
    assert outcome[:5] == ["PARSE_FAILED"] * 5
    assert outcome[5] == "VALID"
    assert rows[5]["edge_ingest_time"] == dt.datetime(2026, 3, 2, 10, 0)
    assert (outcome[6], rows[6]["detail"]) == ("NULL_EVENT", "edge_ingest_time")
    assert outcome[7:] == ["NULL_EVENT"] * 5


def test_uplink_fields(spark):
    values = [
        envelope(payload=uplink(f_cnt="12", time="2026-03-02T10:00:00Z", value=13.5)),
        envelope(payload=uplink(f_cnt=12.9, eventTime=None, time="2026-03-02T10:00:00Z")),
        envelope(payload=uplink(f_cnt=True, value="14.0")),
        envelope(payload=uplink(f_cnt=None)),
        envelope(payload=uplink(f_cnt="abc")),
        envelope(payload=uplink(f_cnt=99999999999)),
        envelope(payload=json.dumps({"deviceInfo": {"devEui": "x"}})),
        envelope(payload=uplink(time="2026-03-02T10:00:00")),       # zoneless device time
        envelope(payload='{"deviceInfo": {"devEui": "x"}, "fC'),   # truncated payload
        envelope(payload=json.dumps(uplink())),                     # double-encoded payload
        envelope(payload=uplink(dev_eui=""), metric=""),
    ]
    rows = parsed(spark, values)
    assert [r["f_cnt"] for r in rows[:7]] == [12, 12, 1, 0, 0, 0, None]
    assert rows[0]["value_num"] == 13.5 and rows[2]["value_num"] is None
    assert rows[0]["event_time"] == dt.datetime(2026, 3, 2, 10, 0)
    assert rows[1]["event_time"] is None
    assert [r["outcome"] for r in rows[7:9]] == ["PARSE_FAILED", "PARSE_FAILED"]
    assert (rows[9]["outcome"], rows[9]["detail"]) == ("NULL_EVENT", "dev_eui")
    assert rows[10]["outcome"] == "VALID"


def test_object_payload_and_metric_value(spark):
    frame_payload = json.loads(uplink(data="y4QJxAIr", value=5.0))
    values = [
        json.dumps({"received_at": "2026-03-02T10:00:00Z", "metric": "TEMP", "payload": frame_payload}),
        envelope(payload=uplink(data="y4QJxAIr", value=5.0), metric="temp"),
        envelope(payload=uplink(data="y4QJ", value=5.0), metric="HUMIDITY"),
        envelope(payload=uplink(data="y4QJxAIr"), metric="BATTERY_MV"),
    ]
    rows = parsed(spark, values)
    assert [r["value_num"] for r in rows] == [25.0, 5.0, 5.0, 2948.0]


def test_source_id(spark):
    values = [envelope(payload=uplink(), tenant="F01", line=None, process="FRY", device_type="FRYER_OIL",
                       metric="OIL_TEMP"),
              envelope(payload=uplink(), tenant="", line="L|1", process="null")]
    rows = to_canonical(parse_raw_records(messages(spark, values))).orderBy("source_id").collect()
    assert [r["source_id"] for r in rows] == [".L|1.null.UNIT_SCALE.WEIGHT", "F01.UNKNOWN.FRY.FRYER_OIL.OIL_TEMP"]
