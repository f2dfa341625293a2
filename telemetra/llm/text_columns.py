"""Word and line measures of a text column, as SQL expressions.

Words are runs of characters other than the six ASCII white-space characters.  Null texts count as
empty; lengths are code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words; an empty array for a text without any."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACE}+|{SPACE}+$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"{SPACE}+"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among these."""
    text = left = F.coalesce(text, F.lit(""))
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return (F.length(text) - F.length(left)).cast("long")


def count_runs(text: Column, pattern: str) -> Column:
    """How many times a pattern that matches no empty string is found."""
    return F.size(F.split(F.coalesce(text, F.lit("")), pattern)) - 1


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def repeated_lines(lines: Column) -> Column:
    """How many lines equal an earlier one."""
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash.  Only texts with a repeated hash pay for the sort that
    brings equal windows together.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            again = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False)))
            return F.sort_array(F.transform(again, lambda x: x.i))

        def total(p: Column) -> Column:
            gaps = F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
            return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

        return bound(pairs, lambda s: bound(positions(s), total))

    def measured(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        repeats = bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
        return F.when(F.size(w) > width, repeats).otherwise(0)

    return bound(tokens, measured).cast("long")
