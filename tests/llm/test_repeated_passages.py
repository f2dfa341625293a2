"""Removed passages against looking up every string of 50 bytes."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import repeated_passages


def brute(rows):
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k : k + 50], i)
    out = set()
    for i, d in data.items():
        gone = [False] * len(d)
        for k in range(len(d) - 49):
            if first[d[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(x for x, g in zip(d, gone) if not g)
        out.add((i, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (45, 49, 50, 51, 60, 200)]
    texts = [None, "", "x", "=" * 300, "=" * 49, "ab" * 100, "xab" * 90, shared[-1], shared[-1]]
    for _ in range(50):
        parts = [rng.choice([text(rng.randrange(80)), rng.choice(shared), rng.choice(shared)[rng.randrange(20) :]]) for _ in range(4)]
        texts.append("".join(parts))
    rng.shuffle(texts)
    rows = list(enumerate(texts, 5))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeated_passages.without_repeats(df).drop("kept").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == brute(rows)


def test_copies_do_not_gather_in_one_shard(spark):
    """Of many copies close together, a shard gets the surroundings of one."""
    rng = random.Random(0)
    text = "".join(rng.choice("abcdefgh ") for _ in range(400))
    df = spark.createDataFrame([(i, text) for i in range(500)], "id long, text string").coalesce(1)
    shared = repeated_passages.shared_anchors(df, 4)
    assert shared.groupBy("anchor").count().where("count != 500").count() == 0
    own = [r.anchor for r in shared.where("id = 0").collect()]
    sent = repeated_passages._surroundings(df.withColumn("anchors", F.array(*map(F.lit, own)).cast("array<long>")), 4).collect()
    assert own and sum(len(r.at) // 4 for r in sent if r.at) <= 4 * len(own)
    got = repeated_passages.without_repeats(df, key="id").collect()
    assert {(r.id > 0, r.n_removed) for r in got} == {(False, 0), (True, 400)}


def test_keys_and_empty_table(spark):
    long = "a passage that is well over fifty bytes long, as it must be here"
    df = spark.createDataFrame([(1, long), (None, long), (2, long), (2, long), (3, long), (3, "other")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_removed) for r in repeated_passages.without_repeats(df).collect()))
    assert got == [(0, 0), (1, 0), (2, 64), (2, 64), (3, 0), (3, 0)]
    assert repeated_passages.without_repeats(df.limit(0)).collect() == []


def test_suffixes_are_sorted_in_pieces_of_bounded_size():
    """A shard is settled a few anchors at a time; the rows of one anchor stay together."""
    rng = np.random.default_rng(0)
    key = rng.integers(0, 40, 1000).astype(np.uint64)
    parts = repeated_passages.pieces(key, 100)
    assert sorted(np.concatenate(parts)) == list(range(1000)) and max(map(len, parts)) <= 100 + np.bincount(key.astype(int)).max()
    assert sum(len(set(key[p])) for p in parts) == len(set(key))
    assert [len(p) for p in repeated_passages.pieces(np.zeros(300, np.uint64), 100)] == [300]


def test_only_surroundings_that_differ_are_sorted(monkeypatch):
    """Equal surroundings of an anchor need no sorting, others only from the anchor on; two that differ in their last byte share all passages but one."""
    sizes, sort = [], repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda s: sizes.append(len(s)) or sort(s))
    sides = np.full((6, 60), 97, np.uint8)
    sides[5, 59] = 98
    key, ids, whole = np.array([1, 1, 2, 2, 3, 3], np.uint64), np.array([7, 5, 4, 9, 2, 8]), np.full(6, 30, np.uint8)
    first = repeated_passages.earliest_holder(key, ids, whole, whole, sides)
    assert first[:, :30].tolist() == [[i] * 30 for i in (5, 5, 4, 4, 2, 2)]
    assert first[:, 30].tolist() == [5, 5, 4, 4, 2, 8]
    assert sizes == [2 * 32 + 1]
    n_left = np.array([30, 30, 3, 3], np.uint8)
    first = repeated_passages.earliest_holder(key[:4], ids[:4], n_left, whole[:4], sides[:4])
    assert first[2:].tolist() == [[np.iinfo(np.int64).max] * 27 + [4] * 4] * 2 and len(sizes) == 1
