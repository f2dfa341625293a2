"""Texts rearranged as prefix, suffix and middle, from which a model learns to fill gaps.

One match of ``(unit)*`` over the whole text keeps the end of every repetition.  How many ends there
are is the number of units, and the ends of two drawn units are the places where the text is cut.
The draws come from a hash of the row's key, so reruns agree.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line break, or the rest of the text.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_MADE = ("n", "form", "prefix_chars", "middle_chars", "output")


def cut_points(text: Column, one: Column, other: Column, unit: str = LINE) -> Column:
    """``n`` units of each text, and the code points before the ``first`` and the ``second`` cut.

    A cut follows ``one % (n + 1)`` units, or ``other % (n + 1)``; the smaller comes first.  Units are
    matched from left to right and must be able to cover any text.
    """
    units = regex.compile(f"({unit})*+")

    @F.pandas_udf("n long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for text, *draws in zip(texts, one, other):
            ends = units.fullmatch(text).ends(1)
            first, second = sorted(draw % (len(ends) + 1) for draw in draws)
            found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
        return pd.DataFrame(found, columns=["n", "first", "second"])

    return cut(text, one, other)


def rearranged(
    df: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = LINE
) -> DataFrame:
    """``df`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    ``percent`` of the rows are rearranged, ``suffix_first`` percent of these with the suffix in front.
    The others stay plain, and so do empty texts and texts that hold a marker; their cuts are null.
    Null texts count as empty.  Rows with the same key get the same draws, those without a key too.
    Columns of ``df`` with these names are replaced.
    """
    whole = F.coalesce(df[text], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(df[key].cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = df.select(*[df[c] for c in df.columns if c not in _MADE], whole.alias("_whole"), draw(2).alias("_if"), draw(3).alias("_how"),
                     cut_points(whole, draw(0), draw(1), unit).alias("_cut"))
    whole, first, second = F.col("_whole"), F.col("_cut.first"), F.col("_cut.second")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (F.col("_if") % 100 >= percent)
    rows = rows.withColumn("form", F.when(plain, PLAIN).when(F.col("_how") % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    piece = lambda start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))
    prefix = F.concat(F.lit(PREFIX), piece(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), piece(second, F.length(whole)))
    middle = F.concat(F.lit(MIDDLE), piece(first, second))
    output = (
        F.when(F.col("form") == PLAIN, whole)
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    cut = lambda value: F.when(F.col("form") != PLAIN, value)
    return rows.select(
        *[c for c in df.columns if c not in _MADE],
        F.col("_cut.n").alias("n"),
        "form",
        cut(first).alias("prefix_chars"),
        cut(second - first).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` turned into ``output``."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*[F.get(pieces, F.lit(i)) for i in order])
    return F.when(form == PLAIN, output).when(form == SUFFIX_FIRST, joined(2, 3, 1)).otherwise(joined(1, 3, 2))
