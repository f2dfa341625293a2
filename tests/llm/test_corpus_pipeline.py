"""Stages over odd tables: repeated rows, nulls, and further columns.  The texts are made up."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

#: Columns that the stages' own steps use too.
FURTHER = ("language", "confidence", "size", "source_size", "target", "taken", "position", "positions", "row", "document", "key",
           "count", "bucket", "kept", "component_id", "n_shingles")


def odd_documents(spark):
    common = "the of and a to in is was it for with he be on by at have are this not but had his they from she which".split()
    text = lambda i: " ".join(common[(i * 7 + k * k + k * i) % 27] + ("" if k % 5 else str(i)) for k in range(60))
    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(30)]
    rows += [rows[3], rows[3], (None, text(40), "en", "s1"), (50, None, "en", None), (51, "", "en", "s0"), (52, text(52), None, None),
             (53, text(53) + " write to someone@example.com", "en", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    marks = {name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in FURTHER}
    return docs.withColumn("n_chars", F.length("text").cast("long")).withColumns(marks).repartition(3)


def test_all_stages_keep_further_columns(spark):
    docs = given = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, "").cache()
        assert docs.columns == given.columns, name
        found = docs.collect()
        assert all(r[c] == f"{c}{'none' if r.doc_id is None else r.doc_id}" for r in found for c in FURTHER), name
        ids = Counter(r.doc_id for r in found)
        if name == "language":
            assert ids == Counter(r.doc_id for r in given.collect())
        if name == "near duplicates":
            assert set(ids.values()) == {1} and set(ids) == {*range(30), None, 50, 51, 52, 53}
        if name == "personal data":
            assert len(found) == before.count() and not any("someone@" in (r.text or "") for r in found)
        if name == "source mix":
            assert max(ids.values()) <= 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(r.doc_id for r in pieces) == ids


def test_one_row_of_repeated_documents(spark):
    long = " ".join(f"word{i}" for i in range(80))
    rows = [
        (1, "one text", "b"), (1, "one text", "a"), (1, "one text", "a"), (1, "another version", "a"),
        (2, long, "a"), (2, long, "a"), (3, long, "a"),
        (None, "no id", "a"), (None, "no id", "a"), (None, "no id either", "a"), (None, None, "a"), (None, None, "a"),
        (4, None, "a"), (5, "alone", None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.one_of_each_group(spark, df, "").collect()
    want = [
        (1, "one text", "a"), (1, "another version", "a"), (2, long, "a"), (None, "no id", "a"),
        (None, "no id either", "a"), (None, None, "a"), (4, None, "a"), (5, "alone", None),
    ]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
