"""The live KPI stream stops counting weighings once their day has closed."""

import json

from telemetra.sources.topics import read_message_stream
from telemetra.streaming.jobs import kpi_updates_stream, last_values
from tests.helpers import at, iso, messages


def weighing(minutes, weight):
    """A parsed weighing of a made-up pack scale."""
    return json.dumps({"edgeIngestTime": iso(at(minutes)), "tenantId": "F01", "lineId": "L01",
                       "deviceType": "PACK_SCALE", "metric": "WEIGHT", "valueNum": weight})


def test_late_weighings_do_not_count(spark, tmp_path):
    land, day = str(tmp_path / "bus"), 24 * 60
    for batch in ([weighing(0, 3.0), weighing(5, 4.0)], [weighing(2 * day, 1.0)], [weighing(10, 100.0), weighing(2 * day, 1.0)]):
        messages(spark, batch, "sensor.parsed").coalesce(1).write.mode("append").parquet(land)
        updates = kpi_updates_stream(read_message_stream(spark, land), str(tmp_path / "run"), "2 minutes")
    got = {r.window_start.day: r.value_num for r in last_values(spark, updates).collect()}
    assert got == {2: 7.0, 4: 2.0}
