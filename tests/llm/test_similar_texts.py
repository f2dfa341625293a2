"""Groups of similar texts against comparing every pair."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from telemetra.llm import similar_texts
from telemetra.llm.components import components
from telemetra.settings import TEXT_BATCH_BYTES


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if label[i] == i else root(label[i])

    for i in sets:
        for j in sets:
            if i < j and (both := len(sets[i] & sets[j])) and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(60)] for _ in range(3)]
    texts = [None, "", " \n", "one", "One", "a b c", "A  b\nc", "a b c d e", "a b c d e f", "É b c d e", "é b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 150]))] + rng.choice(passages) * rng.randrange(2)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 14)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    rng.shuffle(texts)
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {tuple(r) for r in similar_texts.similar_groups(df).collect()}
    assert got == brute(rows)
    assert len({r[2] for r in got}) < len(got)


def test_texts_do_not_meet_at_a_passage_that_many_quote(spark, monkeypatch):
    """Texts alike in one passage only: few in each part of the table quote it, many in all of it."""
    passage = [f"p{i}" for i in range(30)]
    rows = [(i, " ".join([f"a{i}-{k}" for k in range(30)] + passage + [f"b{i}-{k}" for k in range(30)])) for i in range(40)]
    tables, written = {}, similar_texts.written
    monkeypatch.setattr(similar_texts, "written", lambda df, name: tables.setdefault(name, written(df, name)))
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), "doc_id long, text string")
    assert {tuple(r) for r in similar_texts.similar_groups(df).collect()} == {(i, 86, i) for i, _ in rows}
    assert tables["shared-shingles"].count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 5000).alias("text"))
    assert similar_texts.similar_groups(texts).agg(F.max("component_id")).first()[0] == 0

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    got = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(got) > 15_000_000 and max(got) < 1.1 * TEXT_BATCH_BYTES


def test_keys_and_empty_table(spark):
    rows = [(None, "a b"), (7, "a b", ), (7, "a b"), (9, "x y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_texts.similar_groups(df).collect()), key=str)
    assert got == [(7, 1, 7), (7, 1, 7), (9, 1, 9), (None, 1, None)]
    assert similar_texts.similar_groups(df.limit(0)).collect() == []


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 150), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(61)} | {(i, 100) for i in (100, 150, 200)}
