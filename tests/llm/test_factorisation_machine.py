"""Pairs in linear time against all pairs, and accuracy on held-out texts.  The texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b
from telemetra.llm import factorisation_machine as fm
from telemetra.llm import on_tables


def test_score_equals_all_pairs():
    rng = np.random.default_rng(0)
    machine = fm.Machine(0.3, rng.normal(size=fm.N_FEATURES), rng.normal(size=(fm.N_FEATURES, fm.FACTORS)))
    (texts,) = b.chunks(pa.array(["a b, B a!", None, "", "$$ x\ny 12"]))
    x = fm.features(texts)
    for i, got in enumerate(fm._forward(machine, x)[0]):
        f, v = (a[x.begin[i] : x.begin[i + 1]] for a in (x.feature, x.value))
        pairs = sum(v[p] * v[q] * machine.factor[f[p]] @ machine.factor[f[q]] for p in range(len(f)) for q in range(p))
        assert np.isclose(got, 0.3 + machine.weight[f] @ v + pairs)


def test_held_out_accuracy(spark):
    """Good texts use either of two words, bad ones both or none: only the pair tells."""
    rng = random.Random(1)
    rows = []
    for i in range(1600):
        left, right = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(20)}" for _ in range(4)] + ["left" if left else "port"] * 4 + ["right" if right else "star"] * 4
        rows.append((i, " ".join(words), int(left != right)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = fm.learned(df.where("doc_id < 1200"), F.col("doc_id").cast("double"))
    got = fm.scored(df.where("doc_id >= 1200"), machine).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in got]) > 0.9


def test_small_shares_are_chosen_exactly(spark):
    df = spark.range(20_000).withColumn("o", F.xxhash64("id").cast("double"))
    want = sorted((r.o, r.id) for r in df.collect())[:7]
    assert sorted((r.o, r.id) for r in fm.first_rows(df, F.col("o"), 7).collect()) == want
    assert fm.first_rows(df, F.col("o"), 30_000).count() == 20_000


def test_few_of_many_rows_teach_both_labels(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "good").otherwise("bad").alias("text"), (1 - F.col("id") % 2).alias("label"))
    got = fm.scored(df.limit(2), fm.learned(df, F.col("id").cast("double"), 16)).collect()
    assert {r.text: r.score > 0.5 for r in got} == {"good": True, "bad": False}


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "", 1)], "doc_id long, text string, score int")
    machine = fm.learned(df.select("text", F.col("score").alias("label")), F.lit(0.0))
    assert all(0 <= r.score <= 1 for r in fm.scored(df, machine).collect())
    nothing = fm.learned(df.select("text", F.col("score").alias("label")).limit(0), F.lit(0.0))
    assert len(fm.scored(df, nothing).collect()) == 2


def test_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    got = on_tables.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
