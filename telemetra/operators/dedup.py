"""Retransmission dedup: drop repeats of (device, frame counter) within a TTL.

In arrival order, per key: the first record is kept and sets the anchor to its
edge time; a later record is kept, and moves the anchor, only when it is more
than the TTL (strictly) after the anchor; any other record is dropped, including
ones older than the anchor, and leaves the anchor alone.  Records with a null
key part or null time are kept and touch no state.

The decision for a record depends on the last kept record of its key, so each
key is folded in arrival order: the key's records are gathered by one shuffle,
sorted by arrival and folded by a higher-order function inside the JVM.  Only
the kept positions are accumulated, and there are at most span / TTL + 1 of
them per key, since kept times increase by more than the TTL.  Keys too large
for one task (a frame counter stuck for days) are listed by find_hot_keys and
decided by the parallel form in dedup_hot; the two routes give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.settings import ARRIVAL_CHUNK_MS, DEDUP_TTL_MS, state_root

RAW_ARRIVAL = ("timestamp", "topic", "partition", "offset")
DEDUP_KEY = ("dev_eui", "f_cnt")


def dedup_ttl(
    df: DataFrame,
    key: Sequence[str] = DEDUP_KEY,
    time_col: str = "edge_ingest_time",
    order: Sequence[str] = RAW_ARRIVAL,
    ttl_ms: int = DEDUP_TTL_MS,
    eligible: str | None = None,
    hot_keys: list[tuple] | None = None,
    chunk_ms: int = ARRIVAL_CHUNK_MS,
) -> DataFrame:
    """Every input row with a boolean ``kept`` column added.

    ``order`` lists the arrival-order columns, which must identify a row up to
    exact copies.  Time is compared in whole milliseconds (truncated).  When
    ``eligible`` names a boolean column, rows where it is not true pass through
    like rows without a key.  (Marking rows instead of filtering them keeps
    the optimizer from copying the parse expressions into a pushed-down filter.)

    ``hot_keys`` lists keys too large for one task (see find_hot_keys); their
    records are decided by the parallel form in dedup_hot and the rest by the fold.
    """
    order = list(order)
    columns = df.columns
    t = F.unix_millis(F.col(time_col))
    conditions = [F.col(c).isNotNull() for c in key] + [t.isNotNull()]
    if eligible is not None:
        conditions.append(F.coalesce(F.col(eligible), F.lit(False)))
    d = df.withColumns({"_t": t, "_has_key": reduce(lambda a, b: a & b, conditions)})
    if hot_keys:
        return _split_hot(d, list(key), order, ttl_ms, hot_keys, chunk_ms, columns)

    return dedup_ttl_fold(d, list(key), order, ttl_ms, columns)


def dedup_ttl_in_parallel(df: DataFrame, key: Sequence[str] = DEDUP_KEY, time_col: str = "edge_ingest_time",
                          order: Sequence[str] = RAW_ARRIVAL, ttl_ms: int = DEDUP_TTL_MS,
                          chunk_ms: int = ARRIVAL_CHUNK_MS) -> DataFrame:
    """``dedup_ttl`` with every key, however small, decided by the form meant for very large keys."""
    from telemetra.operators.dedup_hot import dedup_large_keys

    state_root(df.sparkSession)
    d = df.withColumn("_t", F.unix_millis(F.col(time_col))).checkpoint(eager=True)
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*key, "_t")])
    decided = dedup_large_keys(d.where(whole), key, order, ttl_ms, chunk_ms)
    return decided.select(*df.columns, "kept").unionByName(d.where(~whole).drop("_t").withColumn("kept", F.lit(True)))


def _split_hot(d: DataFrame, key: list[str], order: list[str], ttl_ms: int, hot_keys: list[tuple],
               chunk_ms: int, columns: list[str]) -> DataFrame:
    """Route the listed keys to the parallel form and the rest to the fold."""
    from telemetra.operators.dedup_hot import dedup_large_keys

    spark = d.sparkSession
    state_root(spark)
    hot_ddl = ", ".join(f"_h{i} {d.schema[c].dataType.simpleString()}" for i, c in enumerate(key))
    # The list is bounded by find_hot_keys, so it is broadcast.
    hot = F.broadcast(spark.createDataFrame(hot_keys, hot_ddl).withColumn("_hot", F.lit(True)))
    cond = reduce(lambda a, b: a & b, [d[c] == hot[f"_h{i}"] for i, c in enumerate(key)])
    tagged = d.join(hot, cond, "left").drop(*[f"_h{i}" for i in range(len(key))])
    # Both routes read the tagged rows; they are checkpointed once instead of recomputed.
    tagged = tagged.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)) & F.col("_has_key"))
    tagged = tagged.checkpoint(eager=True)
    large = dedup_large_keys(tagged.filter("_hot"), key, order, ttl_ms, chunk_ms)
    rest = dedup_ttl_fold(tagged.filter("NOT _hot").drop("_hot"), key, order, ttl_ms, columns)
    return rest.unionByName(large.select(*columns, "kept"))


def find_hot_keys(sample: DataFrame, fraction: float, key=DEDUP_KEY, threshold: int = 250_000,
                  max_keys: int = 1000) -> list[tuple]:
    """Keys whose estimated row count (from a ``fraction`` sample) reaches half of ``threshold``.

    At most ``max_keys`` are returned, the largest first, so the list can be
    broadcast; keys left out are still handled exactly by the fold.
    """
    counts = sample.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])).groupBy(*key).count()
    big = counts.filter(F.col("count") >= F.lit(threshold * fraction / 2)).orderBy(F.desc("count")).limit(max_keys)
    return [tuple(r[c] for c in key) for r in big.collect()]


def dedup_ttl_fold(d: DataFrame, key: list[str], order: list[str], ttl_ms: int, columns: list[str]) -> DataFrame:
    """The fold: one shuffle by key, records sorted by arrival and folded in the JVM."""
    # Rows without a full key are kept and touch no state.  They ride in the
    # same shuffle, each in a group of its own named by a hash of its arrival
    # position, so the input is read once and no group grows with their number.
    own = F.xxhash64(*[F.col(c) for c in order])
    group = {f"_k{i}": F.when(F.col("_has_key"), F.col(c)) for i, c in enumerate(key)}
    group["_no_key"] = F.when(~F.col("_has_key"), own)
    # Rows are hash-partitioned on the group first, so the whole collect happens
    # after the shuffle; a map-side partial collect would only copy the rows.
    d = d.withColumns(group).repartition(*group)

    # Arrival columns lead the struct so that sorting the array sorts by arrival.
    rest = [c for c in columns if c not in order]
    row = F.struct(*[F.col(c) for c in order], F.col("_t"), F.col("_has_key"), *[F.col(c) for c in rest])
    grouped = d.groupBy(*group).agg(F.array_sort(F.collect_list(row)).alias("_rows"))

    init = F.struct(
        F.lit(None).cast("long").alias("anchor"),
        F.lit(0).alias("i"),
        F.array().cast("array<int>").alias("kept"),
    )

    def step(acc, x):
        keyed = x["_has_key"]
        take = keyed & (acc["anchor"].isNull() | ((x["_t"] - acc["anchor"]) > F.lit(ttl_ms)))
        return F.struct(
            F.when(take, x["_t"]).otherwise(acc["anchor"]).alias("anchor"),
            (acc["i"] + 1).alias("i"),
            F.when(take | ~keyed, F.array_append(acc["kept"], acc["i"])).otherwise(acc["kept"]).alias("kept"),
        )

    # The fold runs once per key: its result is bound by a one-element transform
    # and paired with every row before the rows are exploded.
    kept_positions = F.aggregate("_rows", init, step)["kept"]
    paired = F.transform(
        F.array(kept_positions),
        lambda kept: F.transform(
            F.col("_rows"), lambda x, i: F.struct(x.alias("r"), F.array_contains(kept, i).alias("kept"))
        ),
    )[0]
    exploded = grouped.select(F.explode(paired).alias("_p"))
    return exploded.select(*[F.col(f"_p.r.{c}").alias(c) for c in columns], F.col("_p.kept").alias("kept"))

