"""Corpus jobs over a table folder: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import class_model, exact_copies, factorisation_machine, fill_in_middle, language, mixing, packing, pii, quality_rules, repeated_passages, similar_texts, vector_search
from telemetra.llm import text_columns as t
from telemetra.llm.work_tables import shard_count, written
from telemetra.tables import read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many addresses, cards and phone numbers it holds, and where."""
    docs = read_table(spark, folder, "documents").select("doc_id", pii.find_pii(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return docs.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]],
        F.sha2(pii.span_digest(F.col("found"), pii.KINDS[:4]), 256).alias("base_sha256"),
        pii.span_digest(F.col("found")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text measures, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.col("text")
    judged = quality_rules.with_verdict(docs)
    of_words = t.bound(
        t.words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            t.repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    measured = judged.select("doc_id", "text", "failed_rule", F.inline(F.array(of_words)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        t.count_of(text, t.SYMBOLS).alias("n_symbols"),
        t.bound(t.lines_with_words(text), t.repeated_lines).alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("failed_rule").isNull()).alias("kept"),
        "failed_rule",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that the training mix takes of it, in training order."""
    docs = read_table(spark, folder, "documents")
    sizes = written(docs.select("doc_id", "source", t.count_words(F.col("text")).alias("size")), "mix-sizes")
    mix = mixing.mixed(sizes, F.col("size"), F.col("source"), [F.col("doc_id")], 4 * shard_count(docs))
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    columns = ["doc_id", "size", "source_size", "target", "taken", "positions"]
    return mix.select(columns).repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens and its place in a training sequence."""
    return packing.packed(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth vector id."""
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_components(F.col("embedding")).alias("v")
    )
    return vector_search.top_k(rows.where(F.col("id") % 50 == 0), rows)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its probability under a class bigram model of nine tenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return class_model.scored(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of word shingles and the group of near duplicates it belongs to."""
    return similar_texts.similar_groups(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left without the passages that earlier documents hold."""
    return repeated_passages.without_repeats(read_table(spark, folder, "documents")).drop("kept")


#: Documents whose most likely language is less likely than this are rejected.
LANGUAGE_CONFIDENCE = 0.5


def with_language(docs: DataFrame) -> DataFrame:
    """Documents, each whole in ``document``, with their language; the source stands for the host."""
    of = lambda name: F.col(f"document.{name}")
    no_address = F.lit(None).cast("string")
    return language.identified(docs.select(F.struct("*").alias("document")), of("text"), of("lang"), of("source"), no_address)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its most likely language, how likely it is, and whether that is enough."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    enough = F.coalesce(F.col("confidence") >= LANGUAGE_CONFIDENCE, F.lit(False))
    return with_language(docs).select("document.doc_id", "language", "confidence", enough.alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its most likely language from text, declared language, host and address suffix."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]{2})", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    filled = lambda c: F.when(c != "", c)
    found = language.identified(pages, text, filled(declared), filled(host), filled(F.regexp_extract(host, r"\.([^.]+)$", 1)))
    return found.select("page_id", "language", "confidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of good quality, by a model of three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    order = F.crc32(F.col("doc_id").cast("string"))
    held_out = F.coalesce(order % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    labelled = docs.join(labels, "doc_id").where(~held_out)
    machine = factorisation_machine.learned(labelled, F.xxhash64("doc_id").cast("double"))
    scored = factorisation_machine.scored(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def fill_in_middle_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where it is cut for filling gaps, and hashes of the new text and of the text rebuilt from it."""
    made = fill_in_middle.rearranged(read_table(spark, folder, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    hashes = F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays of all documents with the same text, white space aside."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))
