"""Text measures against a plain count, and the cascade's verdicts.  The texts are made up."""

import re
from collections import Counter

from pyspark.sql import functions as F

from telemetra.llm import quality_rules
from telemetra.llm import text_columns as t

TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c",
    "a b c a b c",
    "a a a a a",
    " one  two\x0bthree x\n\none two\x0bthree x\n# é|é\n \n \n",
    "x y z x y z x y w x y z",
    "\n".join(["the same line"] * 40),
    " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3 w4",
    "LOUD!! " * 60,
    "plain words stand here " * 2 + " ".join(f"word{i}" for i in range(60)),
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), sum(c in t.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    text = F.col("text")
    got = df.select(
        t.count_words(text),
        F.length(F.array_join(t.words(text), "")),
        t.count_of(text, t.SYMBOLS),
        t.bound(t.lines_with_words(text), t.repeated_lines),
        t.repeated_window_words(t.words(text)),
    )
    assert [tuple(r) for r in got.collect()] == [plain(x) for x in TEXTS]


def test_order_changes_no_verdict(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "failed_rule int, text string")
    rejects = quality_rules.rules(df.text)
    for order in (list(rejects), list(rejects)[::-1], quality_rules.ordered(df.select("text"), rejects)):
        assert sorted(order) == sorted(rejects)
        kept = df.where(quality_rules.first_failed(rejects, order).isNull())
        assert [r.text for r in kept.collect()] == [TEXTS[9], TEXTS[11]]


def test_named_rule_is_the_same_for_any_order(spark, monkeypatch):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    named = []
    for step in (1, -1):
        monkeypatch.setattr(quality_rules, "ordered", lambda _, rejects: list(rejects)[::step])
        named.append([r.failed_rule for r in quality_rules.with_verdict(df).orderBy("i").collect()])
    assert named[0] == named[1] and named[0][8:] == ["repeated_lines", None, "shouting", None]


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert quality_rules.with_verdict(df).collect() == []
