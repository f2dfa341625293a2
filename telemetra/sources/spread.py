"""Spreading of small inputs over the session's cores.

A table stored as one Parquet row group is read by one task, so parsing it
would use one core.  Inputs of fewer than ``most`` partitions, which is a few
gigabytes at the usual split size, are redistributed over the
cores, ``most`` of them at the most.  Larger inputs are never shuffled here,
however many cores the cluster has.

Rows are dealt out by a hash of what names them.  Round-robin would sort each
task's rows first, and a task that reads a large split holds all of them then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PARTITIONS = 32


def spread(df: DataFrame, *name: str, most: int = MOST_PARTITIONS) -> DataFrame:
    """``df`` in enough partitions; the columns ``name`` tell its rows apart."""
    if df.isStreaming:
        return df
    target = min(df.sparkSession.sparkContext.defaultParallelism, most)
    return df.repartition(target, F.xxhash64(*name)) if df.rdd.getNumPartitions() < target else df
