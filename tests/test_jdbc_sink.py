"""Serving rows load over JDBC into an embedded Derby database (in this process, no server)."""

from telemetra.operators.route import route_events, scale_rows
from telemetra.plans import on_tables
from telemetra.sinks.tables import append_jdbc


def test_scale_rows_over_jdbc(spark, tmp_path):
    import os

    from tests.conftest import data_root

    small = os.path.join(data_root(), "sf0.001")
    rows = scale_rows(route_events(on_tables.read_parsed_events_table(spark, small)))
    url = f"jdbc:derby:{tmp_path}/serving;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    append_jdbc(rows, url, "SENSOR_SCALE", props, batch_size=500, partitions=2)
    back = spark.read.jdbc(url, "SENSOR_SCALE", properties=props)
    assert back.count() == rows.count() > 0
    assert set(c.lower() for c in back.columns) == set(rows.columns)
