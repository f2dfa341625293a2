"""Records of the message bus: raw topics, parsed sensor events and KPI events.

A topic record has the Kafka columns key, value, topic, partition, offset and
timestamp.  Tables of such records are read as Parquet (batch or file stream);
the same functions apply to a Kafka source read with those columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.json_parse import with_parsed_json
from telemetra.functions.times import parse_instant
from telemetra.operators.parse import JSON_OPTIONS
from telemetra.schemas import CANONICAL_FIELDS, KPI_FIELDS, MESSAGE_COLUMNS
from telemetra.settings import KPI_TOPIC, PARSED_TOPIC, RAW_TOPICS
from telemetra.sources.spread import spread

MESSAGE_SCHEMA = (
    "key string, value string, topic string, `partition` int, `offset` bigint, `timestamp` timestamp"
)

# A file stream skips files older than this, against the newest seen; sources may be offline for long.
ANY_AGE = "36500d"

NULL_VALUE = "NULL_VALUE"
MALFORMED = "MALFORMED"


def read_messages(spark: SparkSession, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Topic records stored as Parquet, as a batch or as a file stream."""
    if not streaming:
        return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path), "topic", "partition", "offset")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Topic records landing as Parquet files in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topics: tuple[str, ...], streaming: bool = True) -> DataFrame:
    """Topic records from Kafka, from the earliest offset, with key and value as text.

    Needs the spark-sql-kafka connector on the classpath (not part of this package).
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def read_raw_topics(messages: DataFrame, topics: tuple[str, ...] = RAW_TOPICS) -> DataFrame:
    """Records of the three raw topics, unchanged; other topics are ignored."""
    return messages.filter(F.col("topic").isin(*topics)).select(*MESSAGE_COLUMNS)


def merge_raw_streams(*streams: DataFrame) -> DataFrame:
    """Bag union of topic streams: every record kept, nothing reordered."""
    return reduce(lambda a, b: a.unionByName(b), streams)


def _typed(text: Column, kind: str) -> Column:
    if kind == "timestamp":
        return parse_instant(text, lenient=True)
    if kind == "int":
        return F.coalesce(text.try_cast("int"), text.try_cast("double").try_cast("int"))
    return text.try_cast(kind) if kind != "string" else text


def _read_json_topic(messages: DataFrame, topic: str, fields) -> tuple[DataFrame, DataFrame]:
    schema = ", ".join(f"`{js}` string" for _, js, _ in fields) + ", _corrupt string"
    d = with_parsed_json(messages.filter(F.col("topic") == topic), F.col("value"), schema, JSON_OPTIONS, "_e")
    readable = F.col("_e").isNotNull() & F.col("_e._corrupt").isNull() & ~F.col("_e_broken")
    events = d.filter(readable).select(
        "topic", "partition", "offset", "key", "timestamp",
        *[_typed(F.col(f"_e.`{js}`"), kind).alias(name) for name, js, kind in fields],
    )
    set_aside = d.filter(~readable).select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.lit(MALFORMED)).alias("reason"),
    )
    return events, set_aside


def read_parsed_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical events of ``sensor.parsed`` and the records set aside.

    Values that are null, not JSON or not a JSON object are set aside with their
    position and reason.  Missing or null fields give null; ``"NaN"`` reads as NaN.
    """
    return _read_json_topic(messages, PARSED_TOPIC, CANONICAL_FIELDS)


def read_kpi_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """KPI events of ``kpi.event`` (window bounds null on older records) and the records set aside."""
    return _read_json_topic(messages, KPI_TOPIC, KPI_FIELDS)
