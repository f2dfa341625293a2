"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from telemetra.llm import hard_negatives as hn


def brute(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    rows, out = [r for r in rows if None not in r], []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        own = [(i, -s) for s, i, other in ranked if other == label][:positives]
        for p, score in own:
            fit = [(i, -s) for s, i, other in ranked if other != label and low * score <= -100 * s <= high * score]
            out += [(a, p, n + 1, i, score, s) for n, (i, s) in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("scale,width,n,labels", [(3, 2, 500, 4), (300, 16, 700, 3), (2**27, 3, 90, 2), (0, 3, 40, 2), (50, 4, 30, 30)])
def test_equals_brute_force(spark, monkeypatch, scale, width, n, labels):
    monkeypatch.setattr(hn, "PART_ROWS", 120)
    monkeypatch.setattr(hn, "BATCH_ANCHORS", 7)
    monkeypatch.setattr(hn, "STEP", 3)
    rng = np.random.default_rng(n)
    middle = rng.integers(0, scale + 1, width)
    vector = lambda: [int(x) for x in middle + rng.integers(-scale, scale + 1, width)]
    rows = [(i, int(rng.integers(labels)), vector()) for i in range(n)]
    # Many copies of one vector, and rows that take no part.
    rows += [(n + i, i % 2, rows[0][2]) for i in range(30)] + [(5000, None, [1] * width), (5010, 1, None), (None, 1, [1] * width)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "id long, label int, v array<long>, score int")
    got = hn.hard_negatives(df, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0)


def test_without_rows(spark):
    df = spark.createDataFrame([], "id long, label int, v array<long>")
    assert hn.hard_negatives(df, lambda i: i % 10 == 0).collect() == []
