"""Rearranged texts against a plain loop over lines.  The texts are made up."""

import hashlib

from pyspark.sql import functions as F

from telemetra.llm import fill_in_middle as fim

TEXTS = ["", None, "\n", "one", "one\ntwo\n", "a\n\n\nb", "é😀\nñ\n" * 5, "has <M> inside\nx", "<<P\n>S>", "x\r\ny z\n\x0b", "word " * 4000 + "\n", "l\n" * 3000, "a<", "<\n<\n<"]


def expected(key, text, percent, suffix_first):
    text = text or ""
    lines = [line + "\n" for line in text.split("\n")[:-1]] + ([last] if (last := text.split("\n")[-1]) else [])
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return key, len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return key, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_loop_and_restores(spark):
    rows = [(i if i % 17 else None, text, "kept", "x") for i, text in enumerate(TEXTS * 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n string")
    for percent, suffix_first in ((100, 50), (40, 100)):
        made = fim.rearranged(df, percent=percent, suffix_first=suffix_first)
        got = made.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
        want = [expected(key, text, percent, suffix_first) for key, text, *_ in rows]
        same = lambda rows: sorted(map(repr, rows))
        assert same((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) == same(want)
        assert same(r.back for r in got) == same(text or "" for text in TEXTS * 6)
        assert {r.source for r in got} == {"kept"}
    assert fim.rearranged(df.limit(0)).collect() == []
