"""Running aggregates in arrival order that stay parallel when one group is huge.

A running max or sum over ``Window.partitionBy(group).orderBy(arrival)`` puts a
whole group in one task.  Here arrival time is cut into chunks: each
(group, chunk) is scanned by its own window, chunk totals are combined into a
carry from all earlier chunks of the group (a small table), and the carry is
joined back.  The result equals the single window, since max and sum are
associative.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "sum": F.sum}


def arrival_chunk(ts_col: str, chunk_ms: int) -> Column:
    """Chunk number of an arrival timestamp; monotone in arrival order."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(chunk_ms))


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, within)
    return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)


def running_in_arrival_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    specs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    materialize: bool = False,
) -> DataFrame:
    """Add one running aggregate column per spec ``name -> (kind, value)``.

    ``kind`` is ``max`` or ``sum`` (nulls ignored; null when nothing to
    aggregate).  With ``inclusive`` the current row counts, else only rows
    before it.  ``chunk`` must not decrease along ``order``.  Null group values
    form their own group.  The rows feed both the chunk windows and the chunk
    totals; with ``materialize`` they are checkpointed first so that an
    expensive input (parsed messages) is computed once, not once per branch.
    """
    group = list(group)
    if materialize:
        from telemetra.settings import state_root

        state_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    # One non-null text names the group (nulls included, unambiguously), so the
    # window, the chunk totals and the join back all key on (_g, _chunk): the rows
    # are shuffled once and only the small carry table moves again.
    d = df.withColumns({"_chunk": chunk, "_g": F.to_json(F.struct(*[F.col(c) for c in group])) if group else F.lit("")})
    for name, (_, value) in specs.items():
        d = d.withColumn(f"_v_{name}", value)
    upto = 0 if inclusive else -1
    w = Window.partitionBy("_g", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    whole = Window.partitionBy("_g", "_chunk")
    cols = {}
    for name, (kind, _) in specs.items():
        cols[f"_in_{name}"] = _AGG[kind](F.col(f"_v_{name}")).over(w)
        cols[f"_tot_{name}"] = _AGG[kind](F.col(f"_v_{name}")).over(whole)
    d = d.withColumns(cols)

    # Chunk totals come from the same partitioning as the rows, so the input is
    # shuffled (and computed) once for both.
    totals = d.select("_g", "_chunk", *[f"_tot_{name}" for name in specs]).dropDuplicates(["_g", "_chunk"])
    before = Window.partitionBy("_g").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "_g", "_chunk",
        *[_AGG[kind](F.col(f"_tot_{name}")).over(before).alias(f"_carry_{name}") for name, (kind, _) in specs.items()],
    )
    # Both sides are partitioned alike; the planner may take the carry table for a small one, which it need not be.
    joined = d.join(carry.hint("merge"), ["_g", "_chunk"], "inner")
    out = joined.withColumns(
        {name: _combine(kind, F.col(f"_carry_{name}"), F.col(f"_in_{name}")) for name, (kind, _) in specs.items()}
    )
    drop = ["_chunk", "_g"]
    for name in specs:
        drop += [f"_v_{name}", f"_in_{name}", f"_tot_{name}", f"_carry_{name}"]
    return out.drop(*drop)
