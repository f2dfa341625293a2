"""Retransmission dedup: hand-worked sequences and a sequential model."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from telemetra.operators.dedup import dedup_ttl, dedup_ttl_in_parallel
from tests.helpers import T0

DDL = "`timestamp` timestamp, topic string, `partition` int, `offset` bigint, dev_eui string, f_cnt int, " \
      "edge_ingest_time timestamp"
TTL = 30 * 60 * 1000


def run(spark, rows):
    """rows: (dev_eui, f_cnt, edge time in ms after T0 or None), in arrival order."""
    data = [(T0 + dt.timedelta(seconds=i), "t", 0, i, k, c,
             None if ms is None else T0 + dt.timedelta(milliseconds=ms))
            for i, (k, c, ms) in enumerate(rows)]
    out = dedup_ttl(spark.createDataFrame(data, DDL)).orderBy("offset").collect()
    return [r["kept"] for r in out]


def model(rows):
    anchors, kept = {}, []
    for k, c, ms in rows:
        if k is None or c is None or ms is None:
            kept.append(True)
            continue
        a = anchors.get((k, c))
        if a is None or ms - a > TTL:
            anchors[(k, c)] = ms
            kept.append(True)
        else:
            kept.append(False)
    return kept


def minutes(*ms):
    return [("d", 1, int(m * 60_000)) for m in ms]


def test_hand_worked(spark):
    assert run(spark, minutes(0, 10, 30, 40, 65, 75)) == [True, False, False, True, False, True]
    assert run(spark, minutes(0, 30)) == [True, False]
    assert run(spark, [("d", 1, 0), ("d", 1, TTL + 1)]) == [True, True]
    assert run(spark, minutes(100, 0)) == [True, False]
    assert run(spark, [("d", None, 0), ("d", None, 0), (None, 1, 0), ("d", 1, None)]) == [True] * 4
    # The key is case-sensitive and the empty EUI is a device.
    assert run(spark, [("D", 1, 0), ("d", 1, 0), ("", 1, 0), ("", 1, 5)]) == [True, True, True, False]


def test_sub_millisecond_truncation(spark):
    data = [(T0, "t", 0, 0, "d", 1, T0),
            (T0 + dt.timedelta(seconds=1), "t", 0, 1, "d", 1, T0 + dt.timedelta(milliseconds=TTL, microseconds=999))]
    out = dedup_ttl(spark.createDataFrame(data, DDL)).orderBy("offset").collect()
    assert [r["kept"] for r in out] == [True, False]


row = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]),
                st.one_of(st.none(), st.integers(0, 4 * TTL)))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_matches_sequential_model(spark, rows):
    assert run(spark, rows) == model(rows)


def run_split(spark, rows, hot):
    """The same decisions with the given keys routed through the parallel form for large keys."""
    data = [(T0 + dt.timedelta(seconds=i), "t", 0, i, k, c,
             None if ms is None else T0 + dt.timedelta(milliseconds=ms))
            for i, (k, c, ms) in enumerate(rows)]
    out = dedup_ttl(spark.createDataFrame(data, DDL), hot_keys=hot, chunk_ms=4_000).orderBy("offset").collect()
    return [r["kept"] for r in out]


def test_large_key_form_hand_worked(spark):
    hot = [("d", 1)]
    assert run_split(spark, minutes(0, 10, 30, 40, 65, 75), hot) == [True, False, False, True, False, True]
    assert run_split(spark, minutes(100, 0, 131, 131, 20, 162), hot) == [True, False, True, False, False, True]


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_large_key_form_matches_model(spark, rows):
    assert run_split(spark, rows, [("a", 1), ("b", 2), ("a", 2)]) == model(rows)


def test_parser_large_key_route_matches_fold(spark):
    """The stuck frame counter of the busiest pack scale, forced through the parallel form."""
    import os

    from telemetra.plans import parser_job
    from telemetra.sources.topics import read_messages, read_raw_topics
    from tests.conftest import data_root

    raw = read_raw_topics(read_messages(spark, os.path.join(data_root(), "sf0.01", "raw_messages.parquet")))
    cols = ["topic", "partition", "offset", "kept"]
    fold = parser_job.parse_raw(raw, carry=()).select(*cols)
    split = parser_job.parse_raw(raw, carry=(), large_key_rows=40, sample_fraction=1.0).select(*cols)
    assert sorted(map(tuple, fold.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_large_keys_are_not_sent_through_the_driver(spark):
    """Whatever size the planner expects of parsed records."""
    data = [(T0, "t", 0, i, "a", 1, T0 + dt.timedelta(minutes=20 * i)) for i in range(4)]
    decided = dedup_ttl_in_parallel(spark.createDataFrame(data, DDL))
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [r.kept for r in decided.orderBy("offset").collect()] == [True, False, True, False]
