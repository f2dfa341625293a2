"""Edge gateway logs: rows of each gateway's ``raw_logs`` file, with the file name.

The gateways store ``received_at`` as ISO-8601 text with a varying number of
fraction digits, so text order is not time order; every range test here is on
the parsed instant.  Rows are named by (source_file, id); a file collected
twice gives exact repeated rows, which are all kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.identity import device_key
from telemetra.functions.times import iso_utc, parse_instant
from telemetra.operators.scan import running_in_arrival_order
from telemetra.schemas import EDGE_LOG_COLUMNS, ENVELOPE_FIELDS
from telemetra.settings import ARRIVAL_CHUNK_MS, EPOCH_START, PAGE_SIZE
from telemetra.sources.spread import spread

EDGE_FILE_SCHEMA = (
    "id bigint, received_at string, topic string, tenant_id string, line_id string, process string, "
    "device_type string, metric string, payload string, source_file string"
)
EDGE_ORDER = ("received_at", "source_file", "id")

# A local time with an offset differs from UTC by at most 14 hours; the text
# prefilter widens the bounds by this much so it never drops a row in range.
_OFFSET_SLACK = dt.timedelta(hours=15)


def _instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def _text_bound(value) -> str:
    return _instant(value).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def _ts(value) -> Column:
    """An instant as a timestamp literal, independent of the session time zone."""
    micros = int(_instant(value).timestamp()) * 1_000_000 + _instant(value).microsecond
    return F.timestamp_micros(F.lit(micros))


def scan_edge_logs(spark: SparkSession, path: str | list[str], start=None, cutoff=None) -> DataFrame:
    """Every edge log row with received_at as a UTC timestamp (microseconds).

    ``path`` is a Parquet file or folder of landed edge logs, or a list of them.  Optional bounds
    keep start < received_at <= cutoff; a text prefilter on the raw column
    lets the Parquet reader skip row groups, and the exact test is on the instant.
    """
    raw = spark.read.schema(EDGE_FILE_SCHEMA).parquet(*([path] if isinstance(path, str) else path))
    text = F.col("received_at")
    if start is not None:
        raw = raw.filter(text >= F.lit(_text_bound(_instant(start) - _OFFSET_SLACK)))
    if cutoff is not None:
        raw = raw.filter(text < F.lit(_text_bound(_instant(cutoff) + _OFFSET_SLACK)))
    logs = spread(raw, "source_file", "id").withColumn("received_at", parse_instant(text, lenient=True)).select(*EDGE_LOG_COLUMNS)
    return restrict_range(logs, start, cutoff) if (start is not None or cutoff is not None) else logs


def restrict_range(logs: DataFrame, start=None, cutoff=None) -> DataFrame:
    """Rows with start < received_at <= cutoff, compared as instants; a missing bound is open."""
    t = F.col("received_at")
    if start is not None:
        logs = logs.filter(t > _ts(start))
    if cutoff is not None:
        logs = logs.filter(t <= _ts(cutoff))
    return logs


def backfill_range(spark: SparkSession, path: str, cutoff=None, start=EPOCH_START) -> DataFrame:
    """History to replay: rows with start < received_at <= cutoff; all ties kept."""
    return scan_edge_logs(spark, path, start, cutoff)


def extract_device_key(logs: DataFrame) -> DataFrame:
    """Add device_key, the first non-empty devEui in the payload text, found by pattern."""
    return logs.withColumn("device_key", device_key(F.col("payload")))


def envelope_value(received_at: Column | None = None) -> Column:
    """The envelope JSON of an edge row: receive time, five routing fields and payload text."""
    fields = []
    for name in ENVELOPE_FIELDS:
        if name == "received_at":
            fields.append(iso_utc(received_at if received_at is not None else F.col("received_at")).alias(name))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def build_envelope(logs: DataFrame) -> DataFrame:
    """Add value, the envelope message of each row; always valid JSON, nulls written as null."""
    return logs.withColumn("value", envelope_value())


def to_messages(logs: DataFrame) -> DataFrame:
    """Keyed envelope messages on each row's topic, with the row's name and time."""
    return logs.select(
        "topic",
        device_key(F.col("payload")).alias("key"),
        envelope_value().alias("value"),
        "source_file", "id", "received_at",
    )


def backfill_counts(replayed: DataFrame) -> DataFrame:
    """Rows replayed per source file (repeated rows each counted)."""
    return replayed.groupBy("source_file").agg(F.count(F.lit(1)).alias("replayed_rows"))


def number_rows(logs: DataFrame, chunk_ms: int = ARRIVAL_CHUNK_MS) -> DataFrame:
    """Add rn, the 1-based position of each row in its file by (received_at, id).

    Positions come from a running count chunked by receive time, so one very
    large file is still numbered by many tasks.  Exact repeated rows take
    consecutive positions.
    """
    chunk = F.floor(F.unix_millis("received_at") / F.lit(chunk_ms))
    d = running_in_arrival_order(
        logs.filter(F.col("received_at").isNotNull()), ["source_file"], ["received_at", "id"], chunk,
        {"_rn": ("sum", F.lit(1))},
    )
    return d.withColumn("rn", F.col("_rn").cast("int")).drop("_rn")


def earliest_between(logs: DataFrame, after=None, until=None, limit: int | None = 1000,
                     after_id: int | None = None, chunk_ms: int = ARRIVAL_CHUNK_MS) -> DataFrame:
    """The first ``limit`` rows of each file with after < received_at <= until, oldest first.

    Ties are broken by id.  With ``after_id``, the cursor is the pair
    (after, after_id): rows at exactly ``after`` with a larger id are included,
    so paging from the last returned (received_at, id) neither loses nor
    repeats rows, however many share one timestamp.

    Rows are first counted by file and hour.  The counts tell where each hour begins and which hours lie
    within the limit; only those are sorted, each by its own task.
    """
    if after_id is None:
        rows = restrict_range(logs, after, until)
    else:
        t = F.col("received_at")
        rows = restrict_range(logs, None, until).filter(
            (t > _ts(after)) | ((t == _ts(after)) & (F.col("id") > F.lit(after_id)))
        )
    # Rows without a time come first, as in any ascending order.
    chunk = F.coalesce(F.floor(F.unix_millis("received_at") / F.lit(chunk_ms)), F.lit(-(2**62)))
    rows = rows.withColumns({"_file": F.to_json(F.struct("source_file")), "_chunk": chunk})
    earlier = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_file", "_chunk").count()
    starts = counts.select("_file", "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    if limit is not None:
        starts = starts.where(F.col("_start") < limit)
    within = F.row_number().over(Window.partitionBy("_file", "_chunk").orderBy("received_at", "id"))
    numbered = rows.join(starts, ["_file", "_chunk"]).withColumn("rn", (F.col("_start") + within).cast("int"))
    if limit is not None:
        numbered = numbered.filter(F.col("rn") <= limit)
    return numbered.select("source_file", "rn", "id", "received_at", "topic", "payload")


def page_plan(rows: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages of at most ``page_size`` rows per file, with first and last (received_at, id)."""
    numbered = number_rows(rows)
    page = (F.floor((F.col("rn") - 1) / F.lit(page_size)) + 1).cast("int")
    pos = F.struct("received_at", "id")
    agg = numbered.withColumn("page", page).groupBy("source_file", "page").agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.min(pos).alias("_first"), F.max(pos).alias("_last")
    )
    return agg.select(
        "source_file", "page", "rows",
        F.col("_first.received_at").alias("first_received_at"), F.col("_first.id").alias("first_id"),
        F.col("_last.received_at").alias("last_received_at"), F.col("_last.id").alias("last_id"),
    )


def late_written_rows(logs: DataFrame, id_chunk: int = 100_000) -> DataFrame:
    """Per file: rows, rows written after a row with a later receive time, and the largest such lag.

    A row is late when its received_at is earlier than the latest received_at
    of the rows written before it (smaller id).  A cursor on receive time alone
    skips such rows; their count and lag size the risk.  The running latest
    time is a chunked scan in id order, so one very large file still spreads
    over many tasks.
    """
    d = running_in_arrival_order(
        logs.filter(F.col("received_at").isNotNull()), ["source_file"], ["id", "received_at"],
        F.floor(F.col("id") / F.lit(id_chunk)), {"_latest": ("max", F.col("received_at"))}, inclusive=False,
    )
    late = F.col("_latest").isNotNull() & (F.col("received_at") < F.col("_latest"))
    lag_ms = F.when(late, F.floor((F.unix_micros("_latest") - F.unix_micros("received_at")) / F.lit(1000)))
    return d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(lag_ms).cast("long").alias("max_lag_ms"),
    )
