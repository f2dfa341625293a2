"""Removal of passages that an earlier document holds too, exact to the byte.

Every string of ``PASSAGE`` bytes holds an anchor: its ``ANCHOR`` bytes with the smallest hash.  Equal
strings have equal anchors, so only anchors that two or more documents hold matter.  Their
surroundings are dealt out by anchor; each shard writes those that differ into one text in which an
anchor is a single symbol, sorts the suffixes by induction and reads off the common prefixes which
strings are repeated and the smallest document that holds them.

What equal texts close together in the input tell about each other is settled before anything is dealt
out.  A shard gets few of the copies of a passage then, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b
from telemetra.llm.suffix_array import common_prefixes, suffix_array
from telemetra.llm.work_tables import rows_of, shard_count, written
from telemetra.settings import ensure_text_settings

PASSAGE = 50
ANCHOR = 20
#: Bytes before and after an anchor that a passage around it can reach.
SIDE = PASSAGE - ANCHOR
#: Symbols below this are no bytes: the end of a shard's text, and the end of one surrounding.
_BYTES = 2
#: About how many surroundings have their suffixes sorted together.
TOGETHER = 20_000
#: The part of an anchor's hash that is sent to find shared ones.  Where two anchors agree in it by chance,
#: their surroundings are compared for nothing.
MARK = np.uint64(2**40 - 1)


def _reach(values: np.ndarray, width: int, smallest: bool) -> np.ndarray:
    """Smallest or largest of ``width`` values from each place on; fewer at the end."""
    pick, have = (np.minimum if smallest else np.maximum), 1
    values = values.copy()
    while have < width:
        step = min(have, width - have)
        pick(values[:-step], values[step:], out=values[:-step]) if step < len(values) else None
        have += step
    return values


def anchors(texts: b.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and text number of every anchor of the passages of these texts."""
    n = len(texts.data)
    if n < PASSAGE:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    sums = b.range_sums(texts.data)
    top = np.uint64(2**64 - 1)
    hashes = np.full(n, top)
    hashes[: n - ANCHOR + 1] = b.range_hash(sums, slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    whole = np.arange(n) + PASSAGE <= texts.offsets[1:][owner]
    least = np.where(whole, _reach(hashes, SIDE + 1, True), np.uint64(0))
    # An anchor is the smallest hash of one of the passages that begin up to SIDE bytes before it.
    reached = _reach(least[::-1], SIDE + 1, False)[::-1]
    at = np.flatnonzero((reached == hashes) & (hashes != top))
    return at, hashes[at], owner[at]


def _framed(batch: pa.RecordBatch, columns: tuple[str, ...]) -> pa.RecordBatch:
    """A batch of ``dealt`` with all of these columns, null where it has none."""
    have = dict(zip(batch.schema.names, batch.columns))
    values = [have.get(c, pa.nulls(len(batch), pa.binary())) for c in columns]
    return pa.RecordBatch.from_arrays([have["shard"], *values], ["shard", *columns])


def _spread(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Keys that deal settled rows out evenly."""
    return b.mix(b.mix(ids.view(np.uint64)) ^ other.astype(np.uint64))


def shared_anchors(rows: DataFrame, shards: int) -> DataFrame:
    """``id`` and ``anchor`` (its ``MARK`` bits) of each anchor that documents with different ids hold."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for texts in b.chunks(batch["text"]):
                _, found, owner = anchors(texts)
                if not len(found):
                    continue
                found = found & MARK
                own = ids[texts.first + owner]
                order = np.lexsort((own, found))
                found, own = found[order], own[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
                found, own = found[new], own[new]
                # The smallest and largest id of an anchor speak for those between, which share it.
                outer = np.ones(len(found), bool)
                outer[1:-1] = (found[1:-1] != found[:-2]) | (found[1:-1] != found[2:])
                yield _framed(b.dealt(found[outer], shards, id=own[outer]), names)
                if not outer.all():
                    found, own = found[~outer], own[~outer]
                    yield _framed(b.dealt(_spread(own, found), shards, id=own, anchor=found), names)

    def shared(table: pa.Table) -> pa.Table:
        settled, table = table.filter(table["anchor"].is_valid()), table.filter(table["anchor"].is_null())
        key, ids = b.gathered(table, "key", np.int64), b.gathered(table, "id", np.int64)
        order = np.argsort(key, kind="stable")
        key, ids = key[order], ids[order]
        begin = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        size = np.diff(begin, append=len(key))
        several = np.repeat(np.minimum.reduceat(ids, begin) < np.maximum.reduceat(ids, begin), size)
        ids = np.concatenate([ids[several], b.gathered(settled, "id", np.int64)])
        return pa.table({"id": ids, "anchor": np.concatenate([key[several], b.gathered(settled, "anchor", np.int64)])})

    names = ("key", "id", "anchor")
    dealt = rows.select("id", "text").mapInArrow(send, "shard int, " + ", ".join(f"{c} binary" for c in names))
    return b.by_shard(dealt, shared, "id long, anchor long")


def _equal(key: np.ndarray, ids: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each surrounding, the same for equal ones, and where each number has its smallest id."""
    packed = np.column_stack([key.view(np.uint8).reshape(-1, 8), n_left, n_right, sides])
    wide = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    mark = np.zeros(len(key), np.uint64)
    for column in wide.T:
        mark = b.mix(mark ^ column) + np.uint64(1)
    order = np.lexsort((ids, mark))
    new = np.ones(len(key), bool)
    new[1:] = (packed[order[1:]] != packed[order[:-1]]).any(axis=1)
    which = np.empty(len(key), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, order[new]


def _surroundings(rows: DataFrame, shards: int) -> DataFrame:
    """The bytes on both sides of each of a document's anchors in the array ``anchors``.

    Where a document with a smaller id nearby has equal ones, all passages around the anchor are
    repeated: such rows have their ``start`` and ``end`` instead.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for texts in b.chunks(batch["text"]):
                size = len(texts.offsets) - 1
                wanted = np.unique(batch["anchors"].slice(texts.first, size).flatten().to_numpy()).view(np.uint64)
                at, found, owner = anchors(texts)
                use = np.isin(found & MARK, wanted)
                at, found, owner = at[use], found[use], owner[use]
                padded = np.pad(texts.data, (SIDE, PASSAGE))
                begin, end = texts.offsets[owner], texts.offsets[owner + 1]
                n_left, n_right = np.minimum(SIDE, at - begin), np.minimum(SIDE, end - at - ANCHOR)
                side = np.arange(SIDE)
                for part in np.array_split(np.arange(len(at)), 1 + len(at) // 100_000):
                    if len(part):
                        left = padded[at[part, None] + side] * (side >= SIDE - n_left[part, None])
                        right = padded[at[part, None] + SIDE + ANCHOR + side] * (side < n_right[part, None])
                        key, own, place = found[part], ids[texts.first + owner[part]], (at - begin)[part]
                        before, after = n_left[part].astype(np.uint8), n_right[part].astype(np.uint8)
                        sides = np.concatenate([left, right], axis=1)
                        which, least = _equal(key, own, before, after, sides)
                        again = own > own[least][which]
                        yield _framed(b.dealt(
                            key[~again], shards, id=own[~again], at=place[~again].astype(np.int32),
                            n_left=before[~again], n_right=after[~again], sides=sides[~again],
                        ), names)
                        if again.any():
                            own, place = own[again], place[again]
                            start, end = place - before[again], place + ANCHOR + after[again]
                            yield _framed(b.dealt(_spread(own, place), shards, id=own, start=start, end=end), names)

    names = ("key", "id", "at", "n_left", "n_right", "sides", "start", "end")
    kinds = ", ".join(f"{c} binary" for c in names)
    return rows.select("id", "text", "anchors").mapInArrow(send, f"shard int, {kinds}")


def _new(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])


def _by_suffixes(key: np.ndarray, ids: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Smallest id among the suffixes that share SIDE + 1 symbols, for the first SIDE + 1 places of each surrounding.

    The suffixes from the anchors on are sorted first.  They induce the order of those that begin one place
    earlier, and so on to the left.
    """
    size = len(key)
    _, name = np.unique(key, return_inverse=True)
    symbols = np.column_stack([name + 256 + _BYTES, sides[:, SIDE:] + np.int64(_BYTES), np.ones(size, np.int64)])
    there = np.arange(SIDE + 2) <= n_right[:, None]
    there[:, -1] = True
    text = np.append(symbols[there], 0)
    suffixes = suffix_array(text)
    # Anchors are the largest symbols, so the suffixes that begin with one come last.
    at_anchor = suffixes[-size:]
    shared = common_prefixes(text, suffixes, text == 1)[at_anchor]
    order = anchored = np.nonzero(there)[0][at_anchor]
    left, right = np.zeros(size, np.int64), np.empty(size, np.int64)
    first = np.empty((size, SIDE + 1), np.int64)
    for taken in range(SIDE + 1):
        if taken:
            byte = sides[:, SIDE - taken]
            order = order[np.argsort(byte[order], kind="stable")]
            left[order] = np.cumsum(_new(byte[order]) | _new(left[order]))
        # Neighbours with the same bytes on both sides begin with the same passage.
        right[anchored] = np.cumsum(shared <= SIDE - taken)
        begin = np.flatnonzero(_new(left[order]) | _new(right[order]))
        holds = np.where(n_left >= taken, ids, np.iinfo(np.int64).max)[order]
        first[order, SIDE - taken] = np.repeat(np.minimum.reduceat(holds, begin), np.diff(begin, append=size))
    return first


def earliest_holder(key: np.ndarray, ids: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Smallest id that holds the passage from each of SIDE + 1 places before an anchor on.

    A row per surrounding; places from which no whole passage starts have the largest number.
    """
    # Equal surroundings are written once, for the smallest id.
    which, kept = _equal(key, ids, n_left, n_right, sides)
    first = np.repeat(ids[kept, None], SIDE + 1, axis=1)
    # Where all surroundings of an anchor are equal, that id holds every passage; only others are sorted.
    _, name, kinds = np.unique(key[kept], return_inverse=True, return_counts=True)
    differ = kinds[name] > 1
    if differ.any():
        use = kept[differ]
        first[differ] = _by_suffixes(key[use], ids[use], n_left[use], n_right[use], sides[use])
    start = np.arange(SIDE + 1)
    whole = (start >= SIDE - n_left[kept, None]) & (start <= n_right[kept, None])
    return np.where(whole, first, np.iinfo(np.int64).max)[which]


def pieces(key: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in pieces of about ``size`` rows, where rows with the same key stay together.

    Only surroundings of the same anchor are compared, so each piece is settled alone.
    """
    order = np.argsort(key, kind="stable")
    begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    cuts = np.unique(begin[np.searchsorted(begin, np.arange(size, len(key), size), side="right") - 1])
    return np.split(order, cuts[cuts > 0])


def repeated_spans(rows: DataFrame, shards: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of byte ranges covered by passages of documents with smaller ids.

    Ranges overlap.  ``rows`` has ``id``, ``text`` and the array ``anchors``.
    """

    def find(table: pa.Table) -> pa.Table:
        settled, table = table.filter(table["start"].is_valid()), table.filter(table["start"].is_null())
        known = pa.table({c: b.gathered(settled, c, np.int64) for c in ("id", "start", "end")})
        if not len(table):
            return known
        key, ids, at = (b.gathered(table, c, t) for c, t in (("key", np.uint64), ("id", np.int64), ("at", np.int32)))
        n_left, n_right = b.gathered(table, "n_left", np.uint8), b.gathered(table, "n_right", np.uint8)
        sides = b.gathered_text(table, "sides", 2 * SIDE)
        found = [known]
        for part in pieces(key, TOGETHER):
            own = ids[part]
            again = earliest_holder(key[part], own, n_left[part], n_right[part], sides[part]) < own[:, None]
            # Neighbouring places make one range.
            edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, first = np.nonzero(edge == 1)
            last = np.nonzero(edge == -1)[1] - 1
            begin = at[part][row].astype(np.int64) - SIDE
            found.append(pa.table({"id": own[row], "start": begin + first, "end": begin + last + PASSAGE}))
        return pa.concat_tables(found)

    return b.by_shard(_surroundings(rows, shards), find, "id long, start long, end long")


def _cut(text: str | None, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, number of removed runs, and what is left."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    depth = np.zeros(len(data) + 1, np.int64)
    # Ranges of another text with the same key may lie beyond this one; its result is not used.
    np.add.at(depth, np.minimum(starts, len(data)), 1)
    np.add.at(depth, np.minimum(ends, len(data)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
    return int(gone.sum()), int(runs), data[~gone].tobytes()


def without_repeats(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (bytes) of each row.

    ``kept`` is null where nothing was removed.  The key is a whole number.  Rows with a null key, and
    rows whose key comes with several texts, stay whole; null texts count as empty.
    """
    ensure_text_settings(df.sparkSession)
    rows = df.select(df[key].cast("long").alias("id"), F.coalesce(df[text], F.lit("")).alias("text"))
    known, shards = rows.where(F.col("id").isNotNull()), 4 * shard_count(df)
    shared = written(shared_anchors(known, shards), "shared-anchors")
    by_text = shared.groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    spans = written(repeated_spans(rows_of(known, shared, "id").join(by_text, "id"), shards), "repeated-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_cut, texts, starts, ends)), columns=["n_removed", "n_spans", "kept"])

    ranges = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("r"))
    changed = rows_of(known, spans, "id").join(ranges, "id")
    changed = changed.select("id", F.xxhash64("text").alias("h"), cut("text", "r.start", "r.end").alias("cut"))
    # One value each, so that who does not ask for ``kept`` does not have it shuffled.
    values = {"n_removed": F.col("cut.n_removed"), "n_spans": F.col("cut.n_spans"), "kept": F.col("cut.kept"), "cut_sha256": F.sha2("cut.kept", 256)}
    changed = changed.select("id", "h", *[value.alias(name) for name, value in values.items()])
    one = changed.groupBy("id").agg(F.min("h").alias("low"), F.max("h").alias("high"), *[F.first(c).alias(c) for c in values])
    one = one.where("low = high").drop("low", "high")
    whole = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return whole.join(one, "id", "left").select(
        F.col("id").alias(key),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "whole").alias("kept_sha256"),
        "kept",
    )
