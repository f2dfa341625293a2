"""Intermediate tables in the cluster's shared folder, and the number of input splits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.settings import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared state folder and read back.

    Later stages start from these files, so a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shard_count(df: DataFrame, per_split: int = 1) -> int:
    """Number of hash shards for work that grows with ``df``: a multiple of its input splits."""
    return max(1, df.rdd.getNumPartitions()) * per_split


#: Bits of the filter in ``may_hold``; its size is fixed, however many keys there are.
FILTER_BITS = 1 << 26


def filter_of(places: Column, df: DataFrame) -> np.ndarray:
    """Bitmap of ``FILTER_BITS`` bits, as bytes, in which those at ``places`` (from 0) of ``df`` are set."""
    parts = df.select((places + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(own) : row.part * len(own)] = own
    return bits


def is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set."""
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def may_hold(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """Tells whether a value may be among the column ``name`` of ``keys``; false is certain.

    A bitmap of hashed keys decides.  With very many keys it is true more often.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
    bits = filter_of(place(F.col(name)), keys)

    @F.pandas_udf("boolean")
    def possible(places: pd.Series) -> pd.Series:
        return pd.Series(is_set(bits, places.to_numpy()))

    return lambda value: possible(place(value))


def rows_of(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose ``name`` is among ``keys``, without shuffling most of the others."""
    keys = keys.select(name).distinct()
    return df.where(may_hold(keys, name)(F.col(name))).join(keys, name, "left_semi")
