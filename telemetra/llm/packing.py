"""Packing of tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths decides how to pack, so the plan has the same size for any
corpus.  Patterns of two to four lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares; rounded down, they say how often each pattern is used, and what is left
is packed by best fit.  Pieces are then numbered within their length and take the places planned for
these numbers.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tokens import token_ids
from telemetra.llm.work_tables import shard_count, written

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Patterns tried for each longest member, by number of members.
PATTERNS_PER_LENGTH = {2: 1, 3: 3, 4: 3}
FIT_STEPS = 300


def pieces(df: DataFrame, text: str = "text", key: str = "doc_id", limit: int = SEQUENCE_TOKENS,
           tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """A row per piece: key, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document is its token ids and an end id; null and empty texts are the end id alone.  Longer
    documents than ``limit`` are cut so that all pieces but the first have that length.  ``ids`` are
    unsigned 32-bit little-endian numbers.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch[key], batch[text]):
                ids = np.append(token_ids(content, folder), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % limit + 1
                ends = range(first, len(ids) + 1, limit)
                for n, end in enumerate(ends):
                    start = ends[n - 1] if n else 0
                    data = ids[start:end].tobytes()
                    rows.append((name, n, start, end - start, zlib.crc32(data)) + ((data,) if with_ids else ()))
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids).astype(
                {key: batch[key].dtype}
            )

    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return df.select(key, text).mapInPandas(cut, schema)


def _patterns(counts: np.ndarray, limit: int) -> np.ndarray:
    """Rows of lengths, longest first and padded with 0, that add up to ``limit``."""
    rng, present = np.random.default_rng(0), np.flatnonzero(counts[:limit])
    if not len(present):
        return np.zeros((0, 4), int)
    share = counts[present] / counts[present].sum()
    found = [np.zeros((0, 4), int)]
    for members, tries in PATTERNS_PER_LENGTH.items():
        drawn = rng.choice(present, (len(present) * tries * 4, members - 2), p=share)
        rows = np.column_stack([np.repeat(present, tries * 4), drawn])
        rest = limit - rows.sum(1)
        fits = (rest > 0) & (counts[np.clip(rest, 0, limit)] > 0)
        rows = np.column_stack([rows, rest])[fits]
        found.append(np.pad(-np.sort(-rows, axis=1), ((0, 0), (0, 4 - members))))
    return np.unique(np.concatenate(found), axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 with the least squared difference between used and given lengths."""
    used = patterns > 0
    x, past, pace = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    # Largest column sum times largest row sum bounds the squared norm of the pattern matrix.
    step = 1.0 / (4 * max(1, np.bincount(patterns[used], minlength=1).max()))
    ahead = x
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns[used], np.broadcast_to(ahead[:, None], patterns.shape)[used], len(counts))
        slope = np.where(used, (made - counts)[patterns], 0).sum(1)
        past, x = x, np.maximum(0, ahead - step * slope)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, pace = x + (pace - 1) / faster * (x - past), faster
    return x


def _best_fit(left: np.ndarray, limit: int) -> Iterator[tuple[list[int], int]]:
    """Patterns for the remaining lengths: the longest first, then what fills its sequence best."""
    while (present := np.flatnonzero(left)).size:
        row = [int(present[-1])]
        left[row[0]] -= 1
        while (space := limit - sum(row)) > 0 and (fits := present[(present <= space) & (left[present] > 0)]).size:
            pair = fits[left[space - fits] > (fits * 2 == space)]
            row.append(int(fits[-1] if fits[-1] == space or not pair.size else pair[-1]))
            left[row[-1]] -= 1
        lengths, times = np.unique(row, return_counts=True)
        more = int((left[lengths] // times).min())
        left[lengths] -= more * times
        yield row, more + 1


def plan(counts: np.ndarray, limit: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places by (``length``, ``rank``) for a histogram of lengths 0 to ``limit``.

    Each row holds for the ranks from ``rank`` up to the next row's of that length: they go to the
    sequences from ``sequence`` on, one each, at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    chosen = [([limit], int(left[limit]))] if left[limit] else []
    left[limit] = 0
    patterns = _patterns(left, limit)
    repeats = _fit(patterns, left) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        if n := min(int(repeats[i]), int((left[lengths] // times).min())):
            left[lengths] -= n * times
            chosen.append((patterns[i][patterns[i] > 0].tolist(), n))
    chosen += _best_fit(left, limit)
    rank, sequence, slots = np.zeros(limit + 1, np.int64), 0, []
    for row, n in chosen:
        offset = 0
        for length in row:
            slots.append((length, rank[length], sequence, offset))
            rank[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(slots, columns=["length", "rank", "sequence", "offset"], dtype=np.int64).sort_values(
        ["length", "rank"], ignore_index=True
    )


def placed(cut: DataFrame, key: str = "doc_id", limit: int = SEQUENCE_TOKENS, buckets: int = 8) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``.  ``cut`` is read twice and should be a table."""
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64(key, "piece"), F.lit(buckets)))
    counted = cut.groupBy("length", "bucket").count()
    counts = np.zeros(limit + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most `limit` rows
        counts[row.length] = row.n
    slots = plan(counts, limit)
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy(key, "piece")
    ranked = cut.join(starts, ["length", "bucket"]).withColumn("rank", F.col("first") + F.row_number().over(within) - 1)
    code = lambda length, rank: (np.asarray(length, np.int64) << 48) + np.asarray(rank, np.int64)
    begins = code(slots["length"], slots["rank"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(begins, code(batch["length"], batch["rank"]), side="right") - 1
            batch["sequence_id"] = slots["sequence"].to_numpy()[at] + batch["rank"] - slots["rank"].to_numpy()[at]
            batch["offset"] = slots["offset"].to_numpy()[at]
            yield batch.drop(columns="rank")

    columns = [c for c in cut.columns if c != "bucket"]
    out = ", ".join(f"`{c}` {cut.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.select(*columns, "rank").mapInPandas(place, f"{out}, sequence_id long, offset long")


def packed(df: DataFrame, text: str = "text", key: str = "doc_id", limit: int = SEQUENCE_TOKENS,
           tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """All documents of ``df`` cut, tokenized once and placed into few sequences."""
    cut = written(pieces(df, text, key, limit, tokenizer_dir, with_ids), "pieces")
    return placed(cut, key, limit, 4 * shard_count(df))


def sequences(placed_with_ids: DataFrame) -> DataFrame:
    """A row per sequence with its ids in order, as unsigned 32-bit little-endian numbers."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p.ids))
    return placed_with_ids.groupBy("sequence_id").agg(joined.alias("ids"))
