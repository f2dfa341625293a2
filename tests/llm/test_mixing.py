"""Targets against repeated resharing, and how near the mix comes to them."""

import random

import pytest
from pyspark.sql import functions as F

from telemetra.llm import mixing


def reshared(sizes):
    """Share by weight, stop what exceeds its limit, share the rest again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, stopped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in stopped]
        left = total - sum(stopped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return stopped | share
        stopped |= over


@pytest.mark.parametrize("seed", range(4))
def test_mix(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "a", "é", "z", "\U0001f600", "hot", "tiny"]
    rows = [(i, rng.choice(names[:-2]), rng.choice([0, 1, 5, 30, 200])) for i in range(300)]
    rows += [(i, "hot", 50) for i in range(1000, 1400)] + [(5000, "tiny", 3)] * 2 + [(None, "none", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("mine"))
    make = lambda: mixing.mixed(df, F.col("size"), F.col("source"), [F.col("doc_id")], 7)
    got = make().collect()
    assert len(got) == len(rows) and make().exceptAll(make()).count() == 0
    sizes = {s: sum(z or 0 for _, x, z in rows if x == s) for s in {r[1] for r in rows}}
    want = reshared(sizes)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 100
    assert all(r.taken == len(r.positions) * r.size <= 3 * r.size for r in got)
    assert all(0 <= p <= 1 for r in got for p in r.positions)


def test_number_of_buckets_changes_nothing(spark):
    rows = [(i, "abc"[i % 3], 1 + i % 50) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = lambda n: {r.doc_id: r.positions for r in mixing.mixed(df, F.col("size"), F.col("source"), [F.col("doc_id")], n).collect()}
    one = mix(1)
    assert len(one) == 600 and mix(4) == one and mix(37) == one


def test_training_order_and_empty_table(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(200)], "doc_id long, source string, size long")
    mix = lambda d: mixing.mixed(d, F.col("size"), F.col("source"), [F.col("doc_id")], 2)
    order = [r.position for r in mixing.in_training_order(mix(df)).collect()]
    assert order == sorted(order) and len(order) == 200
    assert mix(df.limit(0)).collect() == []
    assert [r.taken for r in mix(df.withColumn("size", F.lit(None).cast("long"))).collect()] == [0] * 200
