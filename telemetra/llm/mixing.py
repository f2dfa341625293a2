"""A training mix that takes each source to its target share along a curriculum.

Every source has a weight and a weight schedule over training time 0 to 1.  Its documents stand in
one fixed order, repeated up to ``MAX_PASSES`` times; the running total of words up to a document,
put through the inverse of the source's cumulated schedule, is the time at which training reaches it.
All steps are SQL expressions and shuffles on (source, bucket), so that a large source is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
#: No source gives more words than this many times its own size.
MAX_PASSES = 3
#: How far a source's rate moves from start to end, by its weight: light sources early, heavy late.
DRIFT = (-0.5, 0.0, 0.5)


def _by_rank(values: tuple, rank: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.pmod(rank - 1, F.lit(len(values))))


def targets(sources: DataFrame) -> DataFrame:
    """Target words of each source, from one row (``source``, ``source_size``) per source.

    The weights repeat over the sources in code-point order, null last.  All targets sum to all
    sizes; a source stops at ``MAX_PASSES`` times its size, and the others share the excess by
    weight.  Sources are filled up in the order in which they would reach their limit.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", _by_rank(WEIGHTS, F.col("rank")))
    limit = F.col("source_size") * MAX_PASSES
    by_limit = everything.orderBy(limit / F.col("weight"), "rank")
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    # The first source that stays below its limit sets the level of all that follow.
    level = level.withColumn("open", F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
    final = F.first("open", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
    return level.select(
        "source", "rank", "source_size", F.coalesce(final * F.col("weight"), limit.cast("double")).alias("target")
    )


def time_of(share: Column, drift: Column) -> Column:
    """When a source has given this share of its words, if its rate grows from 1 - drift to 1 + drift."""
    start = 1 - drift
    return 2 * share / (start + F.sqrt(start * start + 4 * drift * share))


def mixed(df: DataFrame, size: Column, source: Column, order: list[Column], buckets: int) -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``positions`` has the training time of each copy that the mix takes, in [0, 1]; ``taken`` is the
    size times their number.  ``order`` names what tells rows apart: rows that agree in it and in
    size are interchangeable.  Columns of ``df`` with these names are replaced.  Null sizes count
    as 0, and a mix without any words takes nothing.  ``buckets`` is the number of parts that each
    source is split into and should grow with the input.
    """
    made = ("size", "source_size", "target", "taken", "positions")
    rows = df.select(
        F.struct(*[df[c] for c in df.columns if c not in made], F.lit(0).alias("_")).alias("row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("null")).alias("part"),
        F.xxhash64(*order).alias("h"),
        F.struct(*order).alias("tie"),
    )
    # Buckets are ranges of the hash, so the order within a source is the same for any number of them.
    leading = F.shiftright("h", 32) + F.lit(1 << 31)
    rows = rows.withColumn("bucket", F.shiftright(leading * F.lit(buckets), 32))
    counted = rows.groupBy("part", "bucket").agg(F.sum("size").alias("words"), F.first("source").alias("source"))
    per_source = targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")))
    per_source = per_source.withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))).drop("source")
    earlier = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("part", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    placed = rows.join(starts.join(per_source, "part"), ["part", "bucket"])
    within = Window.partitionBy("part", "bucket").orderBy("h", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = placed.withColumn("begin", begin)
    passes = F.array(*[F.lit(k) * F.col("source_size") + F.col("begin") for k in range(MAX_PASSES)])
    # A copy belongs to the mix if its middle lies before the target.
    taken = F.filter(passes, lambda at: at + F.col("size") / 2 < F.col("target"))
    drift = _by_rank(DRIFT, F.col("rank"))
    positions = F.transform(taken, lambda at: time_of(at / F.col("target"), drift))
    return placed.select(
        "row.*", "size", "source_size", "target", (F.size(taken) * F.col("size")).alias("taken"), positions.alias("positions")
    ).drop("_")


def in_training_order(mix: DataFrame) -> DataFrame:
    """A row for each copy that a mix takes, range-sorted by its position."""
    copies = mix.withColumn("position", F.explode("positions")).drop("positions")
    return copies.repartitionByRange("position").sortWithinPartitions("position")
