"""A class-based bigram model of text, after Brown et al.: words belong to classes, a class follows a
class, and a class emits a word.

Classes are found in two steps.  The most frequent words are units of their own, and all others share a
unit with the words that end in the same three bytes; exchange clustering moves units between classes as
long as the likelihood of the class bigrams grows.  Then every known word of the vocabulary, which grows
with the corpus, moves to the class that is likeliest between the classes of its own neighbours.  Only
words too rare for the vocabulary stay with their ending.  Words are lower-cased in A to Z, each text ends
with one end token, and all counts cover the whole training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b
from telemetra.llm.work_tables import shard_count, written

FREQUENT = 512
ENDINGS = 512
CLASSES = 48
SWEEPS = 4
#: Added to each count, here and for one unseen word.
SMOOTHING = 0.1
#: How often the vocabulary is moved to the classes between which its words stand.
MOVES = 2
#: At most this many words, the most frequent ones, have a class of their own and are sent to every task.
VOCABULARY = 131_072
#: Words whose neighbours are sent on at a time.
SLICE = 8192
END = np.uint64(1)


class Tokens(NamedTuple):
    """Tokens of a chunk of texts, an end after the words of each."""

    key: np.ndarray
    ending: np.ndarray
    text: np.ndarray


def _tokens(texts: b.Texts) -> Tokens:
    data = b.lower(texts.data)
    words = b.words(texts)
    sums = b.range_sums(data)
    key = b.range_hash(sums, words.start, words.end)
    ending = b.range_hash(sums, np.maximum(words.start, words.end - 3), words.end) % np.uint64(ENDINGS)
    n = len(texts.offsets) - 1
    after = np.searchsorted(words.text, np.arange(n), side="right")
    return Tokens(
        np.insert(key, after, END), np.insert(ending.astype(np.int64), after, 0), np.insert(words.text, after, np.arange(n))
    )


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def word_counts(train: DataFrame, shards: int) -> DataFrame:
    """``word`` (hash), ``n`` and ``ending`` for every word of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in b.chunks(batch.column(0)):
                tokens = _tokens(texts)
                keys, at, n = np.unique(tokens.key, return_index=True, return_counts=True)
                yield b.dealt(keys, shards, n=n.astype(np.int32), ending=tokens.ending[at].astype(np.int16))

    def total(rows: pa.Table) -> pa.Table:
        keys, first, at = np.unique(b.gathered(rows, "key", np.uint64), return_index=True, return_inverse=True)
        n = np.bincount(at, b.gathered(rows, "n", np.int32), len(keys)).astype(np.int64)
        ending = b.gathered(rows, "ending", np.int16)[first].astype(np.int32)
        return pa.table({"word": keys.view(np.int64), "n": n, "ending": ending})

    dealt = train.select("text").mapInArrow(count, "shard int, key binary, n binary, ending binary")
    return b.by_shard(dealt, total, "word long, n long, ending int")


class Classes(NamedTuple):
    """Class of each word of the vocabulary, whose hashes are sorted, and of all other words by their ending."""

    words: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        """Class of each token; the end of a text is alone in class 0."""
        at, known = _lookup(self.words, tokens.key)
        own = self.of_ending[tokens.ending]
        own[known] = self.of_word[at[known]]
        own[tokens.key == END] = 0
        return own


def bigrams(train: DataFrame, classes: Classes, size: int) -> np.ndarray:
    """How often one of ``size`` classes follows another."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for batch in batches:
            for texts in b.chunks(batch.column(0)):
                own = classes.of(_tokens(texts))
                before = np.concatenate([[0], own[:-1]])
                seen += np.bincount(before * size + own, minlength=size * size)
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], ["pair", "n"])

    pairs = train.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found, out = pairs.toArrow(), np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def moved(train: DataFrame, classes: Classes, step: np.ndarray, share: np.ndarray, shards: int) -> Classes:
    """Each word of the vocabulary in the class that is likeliest between the classes of its neighbours.

    ``step`` has the log probability of a class after a class, ``share`` that of one token among its class.
    """
    size, words = len(step), classes.words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words) * 2 * size, np.int32)
        for batch in batches:
            for texts in b.chunks(batch.column(0)):
                tokens = _tokens(texts)
                own, (at, known) = classes.of(tokens), _lookup(words, tokens.key)
                beside = np.concatenate([[0], own[:-1]]), np.concatenate([own[1:], [0]])
                for side, other in enumerate(beside):
                    cells, n = np.unique((at * 2 + side)[known] * size + other[known], return_counts=True)
                    seen[cells] += n.astype(np.int32)
        rows = seen.reshape(len(words), 2 * size)
        for first in range(0, len(words), SLICE):
            row, cell = np.nonzero(part := rows[first : first + SLICE])
            yield b.dealt(words[first + row], shards, cell=cell.astype(np.uint8), n=part[row, cell])

    def choose(rows: pa.Table) -> pa.Table:
        keys, at = np.unique(b.gathered(rows, "key", np.uint64), return_inverse=True)
        cells = at * 2 * size + b.gathered(rows, "cell", np.uint8)
        before, after = np.bincount(cells, b.gathered(rows, "n", np.int32), len(keys) * 2 * size).reshape(-1, 2, size).swapaxes(0, 1)
        likely = before @ step + after @ step.T + before.sum(1, keepdims=True) * share
        return pa.table({"word": keys.view(np.int64), "class": 1 + likely[:, 1:].argmax(1)})

    dealt = train.select("text").mapInArrow(count, "shard int, key binary, cell binary, n binary")
    found = b.by_shard(dealt, choose, "word long, class long").toArrow()
    of_word = classes.of_word.copy()
    of_word[np.searchsorted(words, found["word"].to_numpy().view(np.uint64))] = found["class"].to_numpy()
    return classes._replace(of_word=of_word)


def exchange(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit by exchange clustering; unit 0 keeps class 0 to itself.

    The likelihood is the sum of n log n over class bigrams less that over classes before and after.
    Each unit in turn, most frequent first, moves to the class where this is largest.
    """
    x = lambda n: n * np.log(np.maximum(n, 1))
    units = len(follows)
    order = np.argsort(-follows.sum(1), kind="stable")
    order = order[order > 0]
    group = np.zeros(units, np.int64)
    group[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[group]
    joint = member.T @ follows @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own = group[u]
            after, before, self_ = follows[u] @ member, follows[:, u] @ member, follows[u, u]
            after[own] -= self_
            before[own] -= self_
            joint[own] -= after
            joint[:, own] -= before
            joint[own, own] -= self_
            rows, columns = joint.sum(1) + before, joint.sum(0) + after
            # What the likelihood gains if the unit's bigrams join each class.
            both = joint.diagonal()
            gain = (x(joint + after) - x(joint)).sum(1) + (x(joint.T + before) - x(joint.T)).sum(1)
            gain -= x(both + after) - x(both) + x(both + before) - x(both)
            gain += x(both + after + before + self_) - x(both)
            n_after, n_before = after.sum() + self_, before.sum() + self_
            gain -= x(rows + n_after) - x(rows) + x(columns + n_before) - x(columns)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            best = own if gain[best] <= gain[own] + 1e-9 else best
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += self_
            member[u, own], member[u, best], group[u] = 0, 1, best
            moved += best != own
        if not moved:
            break
    return group


class Model(NamedTuple):
    """Counts of the vocabulary, classes, and log10 probabilities of class steps and of a token in its class."""

    n: np.ndarray
    classes: Classes
    step: np.ndarray
    emit: np.ndarray
    tokens: int
    unseen: float


def vocabulary(counts: DataFrame) -> Column:
    """Tells the words to know by themselves: all that occur at least so often that few enough do."""
    digits = F.length(F.bin("n"))
    words, least = 0, 64
    for row in sorted(counts.groupBy(digits.alias("digits")).agg(F.count("*").alias("words")).collect(), reverse=True):
        words += row.words
        if words > VOCABULARY:
            break
        least = row.digits
    return (digits >= least) | (F.col("word") == int(END))


def trained(train: DataFrame, shards: int) -> Model:
    """The model of all texts in the column ``text``."""
    counts = written(word_counts(train, shards), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("words")).first()
    known = vocabulary(counts)
    others = counts.where(~known).groupBy("ending").count().toArrow()
    rare = np.bincount(others["ending"].to_numpy(), others["count"].to_numpy(), ENDINGS)
    found = counts.where(known).toArrow()
    words, n, ending = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy(), found["ending"].to_numpy()
    words, n, ending = words[order := np.argsort(words)], n[order], ending[order]
    top = np.lexsort((words, -n))
    top = top[words[top] != END][:FREQUENT]
    # Units: the end, the most frequent words, and the endings of all others.
    units = Classes(words, 1 + len(top) + ending, 1 + len(top) + np.arange(ENDINGS))
    units.of_word[top] = 1 + np.arange(len(top))
    follows = bigrams(train, units, 1 + len(top) + ENDINGS)
    group = exchange(follows)
    classes = Classes(words, group[units.of_word], group[units.of_ending])
    member = np.eye(CLASSES)[group]
    joint = member.T @ follows @ member

    def logs() -> tuple[np.ndarray, np.ndarray]:
        own = classes.of_word[words != END]
        distinct = np.bincount(own, minlength=CLASSES) + np.bincount(classes.of_ending, rare, CLASSES)
        distinct[0] = 1
        step = np.log10((joint + SMOOTHING) / (joint.sum(1, keepdims=True) + SMOOTHING * CLASSES))
        return step, -np.log10(joint.sum(0) + SMOOTHING * (distinct + 1))

    step, emit = logs()
    for _ in range(MOVES):
        classes = moved(train, classes, step, emit, shards)
        joint = bigrams(train, classes, CLASSES)
        step, emit = logs()
    return Model(n, classes, step, emit, total.n, -float(np.log10(total.n + SMOOTHING * (total.words + 1))))


def scored(df: DataFrame, trains: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per text.

    ``trains`` marks the texts to learn from.  ``base_score`` is the log10 probability under smoothed
    word counts alone, ``score`` under the class bigrams.  The key is a whole number or null; null
    texts count as empty.

    One pass over the texts sums what the model and the vocabulary give.  The other words are
    dealt out by hash, each with a mark of its text; a shard sees all uses of a word, so it can count
    them itself and give each text its share.
    """
    rows = df.select(df[key].cast("long").alias("id"), df[text].alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    shards = 4 * shard_count(df)
    model = trained(rows.where("trains"), shards)
    logs = np.log10(model.n + SMOOTHING)
    sums = {"n_tokens": np.int32, "n_known": np.int32, "logs": np.float64, "own": np.float64}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, missing = batch["id"].fill_null(0).to_numpy().view(np.uint64), batch["id"].is_null()
            missing, marks = missing.to_numpy(zero_copy_only=False), batch["trains"].to_numpy(zero_copy_only=False)
            for texts in b.chunks(batch["text"]):
                tokens, size = _tokens(texts), len(texts.offsets) - 1
                here = slice(texts.first, texts.first + size)
                whole = b.range_hash(b.range_sums(texts.data), texts.offsets[:-1], texts.offsets[1:])
                # Tells apart rows with the same id and other texts, and texts without an id.
                ref = np.where(missing[here], b.mix(~whole), ids[here] ^ (whole << np.uint64(48)))
                own = model.classes.of(tokens)
                at, known = _lookup(model.classes.words, tokens.key)
                before = np.concatenate([[0], own[:-1]])
                add = lambda v: np.bincount(tokens.text, v, size)
                common = np.where(known, logs[at], 0) if len(logs) else np.zeros(len(own))
                values = add(None), add(known), add(common), add(model.step[before, own] + model.emit[own])
                yield _framed(b.dealt(
                    b.mix(ref), shards, ref=ref, id=ids[here], missing=missing[here], trains=marks[here],
                    **{k: v.astype(t) for (k, t), v in zip(sums.items(), values)},
                ))
                rare = ~known
                if rare.any():
                    of = tokens.text[rare]
                    yield _framed(b.dealt(tokens.key[rare], shards, ref=ref[of], trains=marks[here][of]))

    def settle(rows: pa.Table) -> pa.Table:
        texts, uses = rows.filter(rows["id"].is_valid()), rows.filter(rows["id"].is_null())
        get = lambda name, kind: b.gathered(texts, name, kind)
        ref, missing = get("ref", np.int64), get("missing", bool)
        out = {"ref": ref, "copies": np.ones(len(ref), np.int64)}
        out |= {"id": pa.array(get("id", np.int64), mask=missing), "trains": get("trains", bool)}
        out |= {k: get(k, t).astype(np.float64) for k, t in sums.items()}
        keys, at = np.unique(b.gathered(uses, "key", np.uint64), return_inverse=True)
        n = np.bincount(at, b.gathered(uses, "trains", bool), len(keys))[at]
        ref, at = np.unique(b.gathered(uses, "ref", np.int64), return_inverse=True)
        part = {"ref": ref, "copies": np.zeros(len(ref), np.int64), "id": pa.nulls(len(ref), pa.int64())}
        part |= {"trains": pa.nulls(len(ref), pa.bool_()), "n_tokens": np.zeros(len(ref)), "own": np.zeros(len(ref))}
        part |= {"n_known": np.bincount(at, n > 0, len(ref)), "logs": np.bincount(at, np.log10(n + SMOOTHING), len(ref))}
        part = pa.table({k: part[k] for k in out})
        return pa.concat_tables([pa.table(out), part.cast(pa.table(out).schema)])

    dealt = rows.mapInArrow(deal, "shard int, " + ", ".join(f"{c} binary" for c in _FRAME))
    parts = b.by_shard(dealt, settle, "ref long, copies long, id long, trains boolean, n_tokens double, n_known double, logs double, own double")
    # Rows with the same id and text fall together here and are told apart again by their number.
    whole = parts.groupBy("ref").agg(
        F.max("id").alias("id"), F.max("trains").alias("trains"), F.sum("copies").alias("copies"),
        *[F.sum(c).alias(c) for c in sums],
    )
    each = lambda c: F.col(c) / F.col("copies")
    return whole.select(
        F.col("id").alias(key),
        (~F.col("trains")).alias("held_out"),
        F.round(each("n_tokens")).cast("long").alias("n_tokens"),
        F.round(each("n_known")).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (each("logs") + each("n_tokens") * model.unseen).alias("base_score"),
        (each("logs") + each("own")).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


_FRAME = ("key", "ref", "trains", "id", "missing", "n_tokens", "n_known", "logs", "own")


def _framed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of ``dealt`` with the columns of both kinds of rows."""
    have = dict(zip(batch.schema.names, batch.columns))
    columns = [have.get(c, pa.nulls(len(batch), pa.binary())) for c in _FRAME]
    return pa.RecordBatch.from_arrays([have["shard"], *columns], ["shard", *_FRAME])
