"""Word counts and base scores against a plain model; class bigrams against word counts on held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import class_model


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^ \t-\r]+", low), None]


@pytest.mark.parametrize("words", [131_072, 20, 0])
def test_base_score(spark, monkeypatch, words):
    monkeypatch.setattr(class_model, "VOCABULARY", words)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "The", "É", "é", "x1", "of,", f"w{rng.randrange(80)}"]) for _ in range(rng.randrange(30)))
             for _ in range(60)]
    rows = list(enumerate([None, "", " \n", "Only here once", *texts])) + [(3, "another text"), (5, texts[1]), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    trains = lambda i: i is not None and i % 4 != 0
    got = class_model.scored(df, F.col("doc_id") % 4 != 0).collect()
    counts = Counter(w for i, text in rows if trains(i) for w in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = []
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        want.append((i is None, i, not trains(i), len(own), sum(w in counts for w in own), n, pytest.approx(base)))
    known = lambda r: (r[0], r[1] or 0, r[3], r[4])
    assert sorted(((r.doc_id is None, *r[:6]) for r in got), key=known) == sorted(want, key=known)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_many_rows_without_an_id(spark):
    texts = [f"w{i} " * (i % 40) for i in range(3000)]
    df = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    got = class_model.scored(df, F.lit(True)).collect()
    assert Counter(r.n_tokens for r in got) == Counter(len(tokens(text)) for text in texts)


def test_classes_predict_held_out_text(spark):
    rng = random.Random(2)
    sides = [[f"{a}{i}" for i in range(40)] for a in ("left", "right")]
    rows = [(i, " ".join(rng.choice(sides[(i + k) % 2]) for k in range(60))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r for r in class_model.scored(df, F.col("doc_id") % 5 != 0).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain > 0.8 * math.log10(2)  # which side comes next is known from the class before


def test_words_beyond_the_most_frequent_get_their_own_class(spark, monkeypatch):
    # Both sides share all endings, so that only a word's neighbours tell its side.
    monkeypatch.setattr(class_model, "FREQUENT", 12)
    rng = random.Random(4)
    sides = [[f"{a}{i:03}" for i in range(60)] for a in ("left", "right")]
    pick = lambda side: side[min(rng.randrange(60), rng.randrange(60))]
    rows = [(i, " ".join(pick(sides[(i + k) % 2]) for k in range(60))) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    gain = {}
    for moves in (0, class_model.MOVES):
        monkeypatch.setattr(class_model, "MOVES", moves)
        got = [r for r in class_model.scored(df, F.col("doc_id") % 5 != 0).collect() if r.held_out]
        gain[moves] = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain[class_model.MOVES] > max(0.8 * math.log10(2), 1.5 * gain[0]), gain


def test_exchange_gain_is_exact():
    follows = np.random.default_rng(3).integers(0, 9, (14, 14)).astype(float)

    def likelihood(group):
        member = np.eye(4)[group]
        joint = member.T @ follows @ member
        x = lambda n: (n * np.log(np.maximum(n, 1))).sum()
        return x(joint) - x(joint.sum(0)) - x(joint.sum(1))

    group = class_model.exchange(follows, 4, 50)
    for unit in range(1, 14):
        for other in (1, 2, 3):
            moved = group.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(group) + 1e-6


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = class_model.scored(df, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, pytest.approx(0))
    assert class_model.scored(df.limit(0), F.lit(True)).collect() == []
