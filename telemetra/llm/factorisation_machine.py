"""Text quality by a factorisation machine.

A text is a sparse vector: shares of its hashed words, and buckets of measures of its structure and
size.  Besides a weight, each feature has a short vector; the inner product of two vectors is the
weight of the pair.  All pairs are summed in linear time, as half of the squared sum less the sum of
squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b

WORD_FEATURES = 1 << 14
FACTORS = 8
#: Buckets of each measure.
STEPS = 16
#: The model is fitted on at most this many labelled texts, chosen by hash.
TRAIN_ROWS = 20_000
EPOCHS = 12
BATCH = 256
RATE = 0.02
_MARKS = [b"#*$%&|<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n"]


class Sparse(NamedTuple):
    """Feature numbers and values, and where each text's features begin."""

    feature: np.ndarray
    value: np.ndarray
    begin: np.ndarray


class Machine(NamedTuple):
    bias: float
    weight: np.ndarray
    factor: np.ndarray


def features(texts: b.Texts) -> Sparse:
    """Features of each text; texts without words have those of structure and size only."""
    n = len(texts.offsets) - 1
    words = b.words(texts)
    sums = b.range_sums(b.lower(texts.data))
    word = (b.range_hash(sums, words.start, words.end) % np.uint64(WORD_FEATURES)).astype(np.int64)
    pair, count = np.unique(words.text * WORD_FEATURES + word, return_counts=True)
    owner, feature = np.divmod(pair, WORD_FEATURES)
    norm = np.sqrt(np.bincount(owner, count.astype(float) ** 2, n))
    size, n_words = np.diff(texts.offsets), np.bincount(words.text, minlength=n)
    kind = np.zeros(256, np.int64)
    for i, marks in enumerate(_MARKS, 1):
        kind[list(marks)] = i
    of = np.repeat(np.arange(n), size)
    seen = np.bincount(of * 8 + kind[texts.data], minlength=8 * n).reshape(n, 8)[:, 1 : 1 + len(_MARKS)]
    shares = seen / np.maximum(n_words, 1)[:, None]
    measures = np.column_stack([4 * np.log2(1 + 8 * shares), np.log2(1 + size), np.log2(1 + n_words), size / np.maximum(n_words, 1)])
    bucket = np.clip(measures, 0, STEPS - 1).astype(np.int64) + WORD_FEATURES + STEPS * np.arange(measures.shape[1])
    owner = np.concatenate([owner, np.repeat(np.arange(n), measures.shape[1])])
    value = np.concatenate([count / norm[pair // WORD_FEATURES], np.full(bucket.size, 0.5)])
    order = np.argsort(owner, kind="stable")
    return Sparse(np.concatenate([feature, bucket.ravel()])[order], value[order], np.searchsorted(owner[order], np.arange(n + 1)))


N_FEATURES = WORD_FEATURES + STEPS * (len(_MARKS) + 3)


def _forward(m: Machine, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and the summed factors of each text."""
    own = m.factor[x.feature] * x.value[:, None]
    total = np.add.reduceat(own, x.begin[:-1])
    squares = np.add.reduceat((own**2).sum(1), x.begin[:-1])
    return m.bias + np.add.reduceat(m.weight[x.feature] * x.value, x.begin[:-1]) + 0.5 * ((total**2).sum(1) - squares), total


def probabilities(m: Machine, x: Sparse) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(m, x)[0], -30, 30)))


def _rows(x: Sparse, rows: np.ndarray) -> Sparse:
    size = np.diff(x.begin)[rows]
    begin = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(begin[-1]) + np.repeat(x.begin[rows] - begin[:-1], size)
    return Sparse(x.feature[at], x.value[at], begin)


def fitted(x: Sparse, label: np.ndarray) -> Machine:
    """Logistic loss with both labels of equal weight, by stochastic gradients scaled per feature."""
    rng = np.random.default_rng(0)
    m = Machine(0.0, np.zeros(N_FEATURES), rng.normal(0, 0.05, (N_FEATURES, FACTORS)))
    if len(set(label.tolist())) < 2:
        return m._replace(bias=float(4 * np.mean(label) - 2) if len(label) else 0.0)
    share = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    past = np.full((N_FEATURES, 1 + FACTORS), 1e-6)
    bias = 0.0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(label)), 1 + len(label) // BATCH):
            part = _rows(x, rows)
            _, total = _forward(m._replace(bias=bias), part)
            error = (probabilities(m._replace(bias=bias), part) - label[rows]) * share[rows] / len(rows)
            size = np.diff(part.begin)
            pull = np.repeat(error, size) * part.value
            slope = np.column_stack([pull, pull[:, None] * (np.repeat(total, size, 0) - m.factor[part.feature] * part.value[:, None])])
            used, at = np.unique(part.feature, return_inverse=True)
            grad = np.column_stack([np.bincount(at, c, len(used)) for c in slope.T])
            past[used] += grad**2
            step = RATE * 5 * grad / np.sqrt(past[used])
            m.weight[used] -= step[:, 0]
            m.factor[used] -= step[:, 1:]
            bias -= RATE * error.sum() * len(rows) ** 0.5
    return m._replace(bias=bias)


def first_rows(df: DataFrame, order: Column, n: int) -> DataFrame:
    """The ``n`` rows where the number ``order`` is smallest, and those that tie with the last.

    The limit is found from the order alone, so no other column is sorted.
    """
    found = df.select(order.alias("o")).orderBy(F.col("o").asc_nulls_last()).limit(n)
    last = found.agg(F.count(F.lit(1)).alias("n"), F.max("o").alias("o")).first()
    return df if last.n < n else df.where(order <= last.o)


def learned(labelled: DataFrame, order: Column, train_rows: int = TRAIN_ROWS) -> Machine:
    """A machine from the columns ``text`` and ``label`` (0 or 1) of the first ``train_rows`` rows.

    ``order`` is a number that picks the rows, smallest first.  Only their features reach the driver.
    """
    chosen = first_rows(labelled, order, train_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in b.chunks(batch["text"]):
                x = features(texts)
                cut = lambda v, t: pa.array([v[i:j].astype(t).tobytes() for i, j in zip(x.begin, x.begin[1:])], pa.binary())
                label = batch["label"].slice(texts.first, len(x.begin) - 1)
                yield pa.RecordBatch.from_arrays([label, cut(x.feature, np.uint16), cut(x.value, np.float32)], ["label", "f", "v"])

    got = chosen.select("text", F.col("label").cast("int").alias("label")).mapInArrow(extract, "label int, f binary, v binary").toArrow()
    parts = [np.frombuffer(f, np.uint16) for f in got["f"].to_pylist()]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    feature = np.concatenate([*parts, np.zeros(0, np.uint16)]).astype(np.int64)
    value = np.frombuffer(b"".join(got["v"].to_pylist()), np.float32).astype(float)
    return fitted(Sparse(feature, value, begin), got["label"].to_numpy())


def scored(df: DataFrame, machine: Machine, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the probability of label 1 for each text; null texts count as empty."""

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(probabilities(machine, features(t)) for t in b.chunks(column))]))

    return df.withColumn(score, of(df[text]))
