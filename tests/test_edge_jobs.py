"""Edge jobs equal the raw-topic route their rows would take through the message bus."""

from pyspark.sql import functions as F

from telemetra.operators.kpi import daily_kpis, select_weighings, tumbling_window
from telemetra.plans import on_tables, parser_job
from telemetra.sources import edge_logs as edge


def test_edge_kpis_equal_the_envelope_route(spark, folder):
    logs = on_tables.scan_edge_logs(spark, folder)
    # Each edge row as the message it is published as; arrival order is receive time, file, id.
    messages = edge.build_envelope(logs).select(
        F.col("source_file").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.col("received_at").alias("timestamp"), F.lit(None).cast("string").alias("key"), "value",
    )
    processed = parser_job.parse_raw(messages, carry=())
    events = parser_job.canonical_events(processed, keep=("topic", "partition", "offset"))
    via_bus = daily_kpis(tumbling_window(select_weighings(events.drop("timestamp"))))
    direct = on_tables.edge_daily_kpis(spark, folder).drop("snapshot_time")
    cols = ["tenant_id", "line_id", "kpi_type", "kpi_key", "window_start", "window_end"]
    a = {tuple(r[c] for c in cols): r["value_num"] for r in direct.collect()}
    b = {tuple(r[c] for c in cols): r["value_num"] for r in via_bus.collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k, v in a.items():
        assert abs(v - b[k]) <= 1e-9 * max(1.0, abs(v))


def test_edge_serving_rows_are_valid_events(spark, folder):
    rows = on_tables.edge_to_serving_tables(spark, folder)
    assert rows.filter(F.col("edge_ingest_time").isNull() | F.col("dev_eui").isNull()
                       | F.col("metric").isNull()).count() == 0
    assert set(r["target"] for r in rows.select("target").distinct().collect()) <= {"env", "scale", "machine"}


def test_every_raw_record_ends_once(spark, folder):
    """Serving rows, dead letters and dropped duplicates partition the raw records."""
    served = on_tables.raw_topics_to_serving(spark, folder).select("topic", "partition", "offset")
    letters = on_tables.parser_dead_letters(spark, folder).select("topic", "partition", "offset")
    dropped = on_tables.dedup_ttl_table(spark, folder).filter("NOT kept").select("topic", "partition", "offset")
    everything = served.unionByName(letters).unionByName(dropped)
    raw = on_tables.read_raw_topics_table(spark, folder).select("topic", "partition", "offset")
    assert everything.count() == raw.count()
    assert everything.exceptAll(raw).count() == 0 and raw.exceptAll(everything).count() == 0
