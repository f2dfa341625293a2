"""A training corpus from raw documents: each stage reads what the one before it wrote.

Stages take the session, the documents and the table folder.  All but the last return documents with
their columns unchanged, whatever further columns there are.  A null text counts as empty, and rows may
repeat or lack an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import mixing, packing, pii, similar_texts
from telemetra.llm import text_columns as t
from telemetra.llm.on_tables import LANGUAGE_CONFIDENCE, with_language
from telemetra.llm.work_tables import may_hold, shard_count, written
from telemetra.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; repeated rows all stay."""
    return with_language(docs).where(F.col("confidence") >= LANGUAGE_CONFIDENCE).select("document.*")


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text, and one for each text among rows without an id.

    Where the other columns differ, the row with the smallest values stays.  Only rows that may be
    repeated are shuffled.
    """
    key = F.xxhash64("doc_id", "text")
    repeated = docs.groupBy(key.alias("key")).count().where("count > 1").select("key")
    possible = may_hold(repeated, "key")(key)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    one = docs.where(possible).groupBy("doc_id", "text").agg(F.min(F.struct(*others)).alias("row"))
    return docs.where(~possible).unionByName(one.select("doc_id", "text", "row.*"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and those without an id.

    Of rows that are delivered several times, one stays.
    """
    groups = similar_texts.similar_groups(docs.select("doc_id", "text"))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return without_repeated_rows(docs).join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = docs.withColumn("text", pii.mask_pii(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the training mix takes them, in training order."""
    rows, of = docs.select(F.struct("*").alias("document")), lambda name: F.col(f"document.{name}")
    mix = mixing.mixed(rows, t.count_words(of("text")), of("source"), [of("doc_id")], 4 * shard_count(docs))
    return mixing.in_training_order(mix).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
