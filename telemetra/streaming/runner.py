"""Starting a streaming query on the files available now and waiting for it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_parquet(stream: DataFrame, run_dir: str, output_mode: str = "append") -> str:
    """Run ``stream`` on everything available into ``run_dir/out``; return that path."""
    out = os.path.join(run_dir, "out")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .option("path", out)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def run_each_batch(stream: DataFrame, run_dir: str, handle: Callable[[DataFrame, int], None],
                   output_mode: str = "append") -> None:
    """Run ``stream`` on everything available, passing each micro-batch and its id to ``handle``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
