"""Quality rules as a short-circuit cascade.

Each rule is a SQL expression that is true for a text to reject.  ``ordered`` measures on a sample
how much time each rule takes and how many texts it rejects, and puts first the rules that reject
most per second; ``first_failed`` then stops at the first rule that rejects a text.  The order only
changes the cost of a verdict, never whether a text is kept.  The rule that is named for a rejected text
is the first in the order of ``rules``, so that reruns agree.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import text_columns as t

#: Texts that the order of the rules is measured on.
SAMPLE_ROWS = 2000


def rules(text: Column) -> dict[str, Column]:
    """The rules by name; null and empty texts are rejected by ``few_words``."""
    chars, n_words = F.length(F.coalesce(text, F.lit(""))), t.count_words(text)
    return {
        "few_words": n_words < 50,
        "symbols": t.count_of(text, t.SYMBOLS) > 0.04 * chars,
        "shouting": t.count_runs(text, r"\p{Lu}{3,}") > 0.3 * n_words,
        "word_length": ~chars.between(3 * n_words, 16 * n_words),
        "repeated_lines": t.bound(
            t.lines_with_words(text),
            lambda lines: (t.repeated_lines(lines) >= 3) & (t.repeated_lines(lines) > 0.3 * F.size(lines)),
        ),
    }


def ordered(df: DataFrame, rejects: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second of work on a sample first."""
    sample = df.limit(sample_rows).persist()
    try:
        rows = max(1, sample.count())

        def seconds(*columns: Column) -> float:
            began = time.perf_counter()
            sample.agg(*columns).collect()
            return time.perf_counter() - began

        hits = sample.agg(*[F.count_if(r).alias(k) for k, r in rejects.items()]).first()
        idle = min(seconds(F.count(F.lit(1))) for _ in range(2))
        cost = {k: max(1e-4, min(seconds(F.count_if(r)) for _ in range(2)) - idle) for k, r in rejects.items()}
    finally:
        sample.unpersist()
    return sorted(rejects, key=lambda k: (-(hits[k] / rows) / cost[k], cost[k], k))


def first_failed(rejects: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in this order that rejects a text; null if none does."""
    verdict = F.when(rejects[order[0]], F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(rejects[name], F.lit(name))
    return verdict


def with_verdict(df: DataFrame, text: str = "text", failed_rule: str = "failed_rule") -> DataFrame:
    """``df`` with the name of the first of ``rules`` that rejects each text, null for texts to keep."""
    rejects = rules(df[text])
    rejected = first_failed(rejects, ordered(df.select(text), rejects)).isNotNull()
    return df.withColumn(failed_rule, F.when(rejected, first_failed(rejects, list(rejects))))
