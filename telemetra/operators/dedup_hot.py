"""Dedup of keys too large for one task: the fold rebuilt from parallel steps.

For one key, a kept record is always a record-breaker: its time exceeds every
earlier record's time (it is more than the TTL past the last kept time, and
every earlier record is at most the TTL past an earlier anchor).  So:

1. An exclusive running max of time in arrival order (chunked by arrival hour,
   so one key spreads over many tasks) drops every record that is not a
   record-breaker.  Record-breakers have strictly increasing times.
2. Among record-breakers the rule is greedy spacing: keep the first, then the
   first one more than the TTL after the last kept.  Each record's successor
   (the first record-breaker more than the TTL later) lies in the next
   TTL-wide time bucket or is the first record of a later bucket, so it is
   found by a window over one bucket (at most TTL-in-milliseconds distinct
   times) plus a small per-bucket table.
3. The kept records are the successor chain from the key's first record,
   found by pointer doubling in about log2(buckets) rounds of joins.

Every table here grows with the input, and parsed records look small to the
planner, so the joins are merge joins: none is sent through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.scan import arrival_chunk, running_in_arrival_order


def _on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in cols])


def dedup_large_keys(d: DataFrame, key: Sequence[str], order: Sequence[str], ttl_ms: int,
                     chunk_ms: int) -> DataFrame:
    """Rows of ``d`` (a full key, ``_t`` set) with ``kept`` decided by the dedup rule."""
    key = list(key)
    scanned = running_in_arrival_order(
        d, key, order, arrival_chunk(order[0], chunk_ms), {"_prev": ("max", F.col("_t"))}, inclusive=False
    ).withColumn("_breaker", F.col("_prev").isNull() | (F.col("_t") > F.col("_prev")))
    scanned = scanned.checkpoint(eager=True)

    breakers = scanned.filter("_breaker").select(*key, "_t").withColumn("_b", F.floor(F.col("_t") / F.lit(ttl_ms)))
    buckets = breakers.groupBy(*key, "_b").agg(F.min("_t").alias("_first"))
    later = Window.partitionBy(*key).orderBy("_b").rangeBetween(2, Window.unboundedFollowing)
    fallback = buckets.select(*key, "_b", F.min("_first").over(later).alias("_fallback"))

    elems = breakers.select(*key, "_b", F.col("_t").alias("_v"), F.lit(0).alias("_probe"),
                            F.lit(None).cast("long").alias("_src"))
    probes = breakers.select(*key, (F.col("_b") + 1).alias("_b"), (F.col("_t") + F.lit(ttl_ms)).alias("_v"),
                             F.lit(1).alias("_probe"), F.col("_t").alias("_src"))
    ahead = Window.partitionBy(*key, "_b").orderBy("_v", "_probe").rowsBetween(Window.currentRow,
                                                                               Window.unboundedFollowing)
    in_next = elems.unionByName(probes).withColumn(
        "_next", F.min(F.when(F.col("_probe") == 0, F.col("_v"))).over(ahead)
    ).filter("_probe = 1").select(*key, F.col("_src").alias("_t"), "_next")

    succ = (breakers.join(in_next.hint("merge"), [*key, "_t"], "left").join(fallback.hint("merge"), [*key, "_b"], "left")
            .select(*key, "_t", F.coalesce("_next", "_fallback").alias("_j")))
    jump = succ.checkpoint(eager=True)

    longest = buckets.groupBy(*key).count().agg(F.max("count")).first()[0] or 1
    path = breakers.groupBy(*key).agg(F.min("_t").alias("_t")).checkpoint(eager=True)
    for _ in range(max(1, math.ceil(math.log2(longest + 1)))):
        step = path.join(jump.hint("merge"), [*key, "_t"]).filter(F.col("_j").isNotNull()).select(*key, F.col("_j").alias("_t"))
        path = path.unionByName(step).distinct().checkpoint(eager=True)
        a, b = jump.alias("a"), jump.alias("b").hint("merge")
        cond = reduce(lambda x, y: x & y, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in key]) & (
            F.col("a._j") == F.col("b._t"))
        jump = a.join(b, cond, "left").select(*[F.col(f"a.{c}") for c in key], F.col("a._t"),
                                              F.col("b._j").alias("_j")).checkpoint(eager=True)

    marked = scanned.join(path.withColumn("_on_path", F.lit(True)).hint("merge"), [*key, "_t"], "left")
    return marked.withColumn("kept", F.col("_breaker") & F.coalesce(F.col("_on_path"), F.lit(False))).drop(
        "_prev", "_breaker", "_on_path")
