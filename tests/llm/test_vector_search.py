"""Top-k search against scoring every row."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetra.llm import vector_search as vs


def brute(queries, rows, k):
    out = []
    for q, a in queries:
        scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale,width,n", [(3, 2, 400), (300, 16, 900), (2**29, 3, 60), (0, 4, 9), (5, 4, 3)])
def test_blocks_equal_brute_force(scale, width, n):
    rng = np.random.default_rng(n)
    rows = [(int(i), [int(x) for x in rng.integers(-scale, scale + 1, width)]) for i in rng.permutation(n)]
    got = vs.best_in_shard(pd.DataFrame(rows[:40], columns=["id", "v"]), pd.DataFrame(rows, columns=["id", "v"]), 5, 16)
    got["rank"] = got.groupby("query_id").cumcount() + 1
    assert sorted(got[["query_id", "rank", "vec_id", "score"]].itertuples(index=False, name=None)) == [
        (q, r, i, min(max(s, -(2**63)), 2**63 - 1)) for q, r, i, s in brute(rows[:40], rows, 5)
    ]


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 50)
    monkeypatch.setattr(vs, "BATCH_QUERIES", 3)
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in rng.normal(size=4)], "x") for i in range(300)]
    bad = [(1000, None, "x"), (1050, [1.0, None], "x"), (1100, [float("nan")], "x"), (1150, [float("inf")], "x"), (None, [1.0], "x")]
    df = spark.createDataFrame(good + bad, "id long, e array<float>, score string")
    rows = df.select("id", vs.whole_components(F.col("e")).alias("v"), "score")
    got = vs.top_k(rows.where("id % 50 = 0"), rows, 5)
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v, _ in good]
    assert sorted(map(tuple, got.collect())) == brute([r for r in whole if r[0] % 50 == 0], whole, 5)
    assert vs.top_k(rows.limit(0), rows.limit(0)).collect() == []
