"""Defaults shared by the jobs, and where jobs keep their durable state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Topic names on the message bus.
RAW_TOPICS = ("sensor.env.raw", "sensor.scale.raw", "machine.raw")
PARSED_TOPIC = "sensor.parsed"
KPI_TOPIC = "kpi.event"
DLQ_TOPIC = "sensor.parse.dlq"

# Retransmission window: a repeat of (device, frame counter) within this many
# milliseconds of the last kept copy is dropped.
DEDUP_TTL_MS = 30 * 60 * 1000

# KPI windows are one UTC day; rows later than window end plus grace are dropped.
KPI_WINDOW_MS = 24 * 60 * 60 * 1000
KPI_GRACE_MS = 2 * 60 * 1000

# Yield counts a unit weight as good inside [YIELD_LO, YIELD_HI] grams.
YIELD_LO = 13.0
YIELD_HI = 15.0

# Payload field that seeds value_num for metrics without a decoded frame.
DEFAULT_VALUE_PATH = "$.value"

# Running scans in arrival order are split into chunks of this many
# milliseconds of arrival time so that one busy group spreads over many tasks.
ARRIVAL_CHUNK_MS = 60 * 60 * 1000

# Replay page size of the edge backfill.
PAGE_SIZE = 1000

EPOCH_START = "1970-01-01T00:00:00Z"

# Texts go to Python in batches of about this many bytes, however long they are.
TEXT_BATCH_BYTES = 4 * 1024 * 1024


def ensure_parser_settings(spark: SparkSession) -> None:
    """Session settings the parsers rely on.

    JSON objects with a repeated key keep the last value, as the devices' JSON
    library does.  The optimizer's per-field rewrite of ``from_json`` is turned
    off: it would parse each message once for every field read from it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")


def ensure_text_settings(spark: SparkSession) -> None:
    """Session settings that jobs over long texts rely on.

    Spark holds each batch for Python several times, outside its heap.  By default a batch is as large
    as 10,000 texts or 64 MB, for each running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def state_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs: the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a fresh
    temporary folder, which is then also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="telemetra-state-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of one job."""
    return os.path.join(state_root(spark), "telemetra", name, uuid.uuid4().hex)
