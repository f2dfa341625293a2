"""Access to the table folder: each table is ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """``table_path`` as a pattern: streams take one file only that way, and a folder of parts too."""
    return os.path.join(base, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
