"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Each positive asks for the best rows whose score lies in a window below its own.  The upper limits of
an anchor's windows split all scores into disjoint slots.  Every part of the rows keeps only the best
of each slot, and so does the merge of all parts.  The slots of an anchor are then put together from
the highest score down; what stands below a window's upper limit begins with that window's rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.vector_search import matrix, products
from telemetra.llm.work_tables import written

#: Rows and anchors that meet in one task.
PART_ROWS = 16_384
BATCH_ANCHORS = 4096
#: Anchors scored at once.
STEP = 64

_FOUND = "anchor_id long, slot long, id long, score long"


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores stand, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], ~scores[near]))][:k]


def best_in_slots(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The k best rows in each slot of each anchor, of its own label or of the others.

    ``limits`` are the upper ends of the slots, rising; scores below ``least`` are in none.
    """
    width = max(max(map(len, anchors["v"])), max(map(len, rows["v"])))
    asked, index = matrix(anchors["v"], width), matrix(rows["v"], width)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for at in range(0, len(anchors), STEP):
        some = anchors.iloc[at : at + STEP]
        scored = zip(some["id"], some["label"], some["limits"], some["least"], products(asked[at : at + STEP], index))
        for anchor, label, limits, least, scores in scored:
            fit = ((labels == label) == same) & (ids != anchor) & (scores >= least)
            for limit in limits:
                inside = np.flatnonzero(fit & (scores <= limit))
                fit[inside] = False
                top = inside[best(ids[inside], scores[inside], k)]
                found.append(pd.DataFrame({"anchor_id": anchor, "slot": limit, "id": ids[top], "score": scores[top]}))
    return pd.concat(found, ignore_index=True)


def searched(anchors: DataFrame, rows: DataFrame, k: int, same: bool) -> DataFrame:
    """``best_in_slots`` over all rows.  Every part of them meets every batch of anchors once.

    For rows of the same label, anchors only visit the parts of their own label.
    """
    parts = max(1, -(-rows.count() // PART_ROWS))
    batches = max(1, -(-anchors.count() // BATCH_ANCHORS))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    ring = (F.col("label") if same else F.lit(0)).alias("ring")
    meeting = ["ring", "part", "batch"]
    left = anchors.select("*", ring, own(batches).alias("batch"), each(parts).alias("part")).groupBy(*meeting)
    right = rows.select("id", "label", "v", ring, own(parts).alias("part"), each(batches).alias("batch")).groupBy(*meeting)

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or rows.empty:
            return pd.DataFrame({c: pd.Series(dtype=np.int64) for c in ("anchor_id", "slot", "id", "score")})
        return best_in_slots(anchors, rows, k, same)

    found = left.cogroup(right).applyInPandas(search, _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def hard_negatives(
    rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The best negatives of each anchor and positive, with ``rank`` from 1 and both scores.

    ``rows`` has ``id``, ``label`` and ``v`` (array of whole numbers); rows with a null in any of them
    take no part, and missing components count as 0.  Scores are inner products, ties go to the smaller
    id.  An anchor's positives are its best other rows of the same label.  A negative has another label
    and scores from ``low`` to ``high`` percent of the positive's score.  Of anchors with the same id,
    the one with the smallest label and vector counts; rows with a repeated id are ranked one by one.
    """
    rows = rows.select("id", "label", "v").dropna()
    anchors = rows.where(is_anchor(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    anchors = written(anchors.select("id", "row.*"), "anchors")
    everything = F.array(F.lit(2**63 - 1)).alias("limits"), F.lit(-(2**63)).alias("least")
    pairs = searched(anchors.select("*", *everything), rows, positives, same=True)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    pairs = written(
        pairs.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                     F.ceil(share(low)).cast("long").alias("lower"), F.floor(share(high)).cast("long").alias("upper")),
        "positives",
    )

    # Windows that hold no number need no slot.
    windows = pairs.where("lower <= upper").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("upper")).alias("limits"), F.min("lower").alias("least")
    )
    slots = searched(written(anchors.join(windows, "id"), "anchors-with-windows"), rows, negatives, same=False)
    # At most positives x negatives rows for each anchor, from the highest score down.
    ranked = F.sort_array(F.collect_list(F.struct(F.bitwise_not("score").alias("down"), "id", "score")))
    merged = slots.groupBy("anchor_id").agg(ranked.alias("ranked"))
    below = F.slice(F.filter("ranked", lambda r: r.score <= F.col("upper")), 1, negatives)
    inside = F.filter(below, lambda r: r.score >= F.col("lower"))
    found = pairs.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "negative"))
    return found.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
