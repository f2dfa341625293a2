"""Exact top-k search by inner product, skipping blocks of rows that cannot reach the result.

Rows stand in blocks of neighbouring ids.  For each query, the largest and smallest value of every
component in a block give an upper bound of the scores in it.  Blocks are scored by descending bound,
from their packed rows, until the bound falls below the k-th best score found.  Blocks are dealt in
shards and queries in batches, so that a task holds one shard and one batch at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 128
SHARD_ROWS = 16_384
BATCH_QUERIES = 2048

_RESULT = "query_id long, vec_id long, score long"


def whole_components(vector: Column) -> Column:
    """floor(256 x) of each component; null if the vector is null or a component null or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros; exact in 64-bit floats as long as no sum of products reaches 2^53."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers, clipped to 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    exact = np.dot(whole(a), whole(b).T)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_in_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> pd.DataFrame:
    """The k best rows of a shard for each query, ties to the smaller id; a query skips its own id."""
    width = max(max(map(len, queries["v"])), max(map(len, rows["v"])))
    rows = rows.sort_values("id", ignore_index=True)
    ids, index, asked = rows["id"].to_numpy(), matrix(rows["v"], width), matrix(queries["v"], width)
    names = queries["id"].to_numpy()
    edges = np.arange(0, len(ids), block_rows)
    high, low = np.maximum.reduceat(index, edges), np.minimum.reduceat(index, edges)
    # Rounding of very large bounds is covered by one part in 2^40.
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    bounds += np.abs(bounds) * 2.0**-40
    order = np.argsort(-bounds, axis=1, kind="stable")
    top_ids = np.full((len(names), k), np.iinfo(np.int64).max)
    top_scores = np.full((len(names), k), np.iinfo(np.int64).min)
    filled = np.zeros(len(names), np.int64)
    active = np.arange(len(names))
    for step in range(len(edges)):
        bound = bounds[active, order[active, step]]
        active = active[(filled[active] < k) | (bound >= top_scores[active, -1])]
        if not len(active):
            break
        wanted = order[active, step]
        by_block = np.argsort(wanted, kind="stable")
        for own in np.split(active[by_block], np.flatnonzero(np.diff(wanted[by_block])) + 1):
            start = edges[order[own[0], step]]
            block = slice(start, start + block_rows)
            scores = products(asked[own], index[block])
            found = np.broadcast_to(ids[block], scores.shape)
            other = found != names[own][:, None]
            all_ids = np.concatenate([top_ids[own], np.where(other, found, np.iinfo(np.int64).max)], axis=1)
            all_scores = np.concatenate([top_scores[own], np.where(other, scores, np.iinfo(np.int64).min)], axis=1)
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            top_ids[own] = np.take_along_axis(all_ids, best, 1)
            top_scores[own] = np.take_along_axis(all_scores, best, 1)
            filled[own] = np.minimum(k, filled[own] + other.sum(1))
    there = np.arange(k) < filled[:, None]
    return pd.DataFrame(
        {"query_id": np.repeat(names, k)[there.ravel()], "vec_id": top_ids[there], "score": top_scores[there]}
    )


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best rows.

    Both inputs have ``id`` (long) and ``v`` (array of whole numbers); rows with a null in either
    take no part, and missing components count as 0.  Of queries with the same id the one with the
    smallest vector counts; rows with a repeated id are ranked one by one.
    """
    rows, queries = rows.dropna(subset=["id", "v"]), queries.dropna(subset=["id", "v"])
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    asked = queries.groupBy("id").agg(F.min("v").alias("v"))
    batches = max(1, -(-queries.count() // BATCH_QUERIES))
    number = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    # Each shard meets each batch of queries; neighbouring ids stay in one shard.
    stripes = F.pmod(F.xxhash64(F.floor(F.col("id") / BLOCK_ROWS)), F.lit(shards)).cast("int")
    left = asked.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch"), F.explode(number(shards)).alias("shard"))
    right = rows.select("id", "v", F.explode(number(batches)).alias("batch"), stripes.alias("shard"))

    def search(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or own.empty:
            return pd.DataFrame({c: pd.Series(dtype=np.int64) for c in ("query_id", "vec_id", "score")})
        return best_in_shard(asked, own, k)

    found = left.groupBy("shard", "batch").cogroup(right.groupBy("shard", "batch")).applyInPandas(search, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
