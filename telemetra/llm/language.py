"""Language of a text from several kinds of evidence, joined by Bayes' rule.

Each kind gives a likelihood for every language: the text's letter trigrams, the language its markup
declares, the suffix of its address, and the host it comes from.  The share of languages on a host is
smoothed towards that of its suffix, and that towards the share over all rows, so a host with few
texts says little.  All counts come from grouped aggregation over all rows.

A text can also be in a language that no row declares.  Its trigrams are then as likely as their
letters are over all texts, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b
from telemetra.settings import ensure_text_settings

TRIGRAMS = 1 << 14
#: How much of each language's trigram likelihood comes from the letters of all texts.
SMOOTHING = 0.1
#: Share of texts in languages that no row declares, before any evidence.
UNDECLARED = 0.01
#: Rows that a prior counts as, at each level of smoothing.
PRIOR_ROWS = 20.0
#: How often a declaration is trusted to name the text's language.
DECLARED_RIGHT = 0.9
#: Trigrams of one text are no independent evidence; their log likelihood is scaled down to so many.
TEXT_WEIGHT = 50.0


class Model(NamedTuple):
    """Languages, and by language the log likelihood of each hashed trigram less that by letters alone."""

    languages: list[str]
    trigram: np.ndarray


def _hashed(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return b.mix((first * 65536 + second * 256 + third).astype(np.uint64)) % np.uint64(TRIGRAMS)


def _trigrams(texts: b.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of letters and spaces, the text of each, and its first byte."""
    data = b.lower(texts.data).astype(np.int64)
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    data = np.where(letter, data, 32)
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = _hashed(data[:-2], data[1:-1], data[2:])
    keep = (owner[:-2] == owner[2:]) & letter[1:-1]
    return code[keep].astype(np.int64), owner[:-2][keep], data[:-2][keep]


def _by_letters(n: np.ndarray) -> np.ndarray:
    """Likelihood of each hashed trigram if its bytes, counted in ``n``, do not depend on each other."""
    used = np.flatnonzero(n)
    share = n[used] / max(1, n.sum())
    middle = np.where(used == 32, 0, share)
    code = _hashed(used[:, None, None], used[:, None], used)
    found = np.bincount(code.ravel().astype(np.int64), (share[:, None, None] * middle[:, None] * share).ravel(), TRIGRAMS)
    # A little for every trigram, as no letter is impossible.
    return 0.99 * found / max(found.sum(), 1e-9) + 0.01 / TRIGRAMS


def _counted(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells and their counts."""
    if cells > 4 * len(cell):
        return np.unique(cell, return_counts=True)
    n = np.bincount(cell, minlength=cells)
    return np.flatnonzero(n), n[n > 0]


def learned(rows: DataFrame) -> Model:
    """Trigram likelihoods from all rows of ``text`` and the declared ``language``."""
    languages = sorted(r.language for r in rows.where("language is not null").select("language").distinct().collect())
    letters = len(languages) * TRIGRAMS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            own = np.array([place.get(x, -1) for x in batch["language"].to_pylist()], np.int64)
            for texts in b.chunks(batch["text"]):
                code, owner, first = _trigrams(texts)
                language = own[texts.first + owner]
                cell, n = _counted((language * TRIGRAMS + code)[language >= 0], letters)
                byte, times = _counted(first, 256)
                columns = np.concatenate([cell, letters + byte]), np.concatenate([n, times])
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cell", "n"])

    counts = rows.select("text", "language").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    got, table = counts.toArrow(), np.zeros(letters + 256, np.float32)
    table[got["cell"].to_numpy()] = got["n"].to_numpy()
    alone, table = _by_letters(table[letters:].astype(float)), table[:letters].reshape(-1, TRIGRAMS)
    # Trigrams that a language lacks count the same for each, however little text it has.
    table *= (1 - SMOOTHING) / np.maximum(table.sum(1, keepdims=True), 1)
    table /= alone.astype(np.float32)
    table += SMOOTHING
    return Model(languages, np.log(table, out=table))


def host_priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """``host`` and ``prior``, an array of shares by language, smoothed from all rows to suffix to host."""
    counts = rows.where("language is not null").groupBy("suffix", "host", "language").count()
    of_suffix = counts.groupBy("suffix", "language").agg(F.sum("count").alias("n"))
    total = {r.language: r.n for r in of_suffix.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    n = max(1, sum(total.values()))
    counted = F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("c")
    share = F.lit(np.array([total.get(x, 0) / n for x in languages]))
    smooth = lambda prior: F.zip_with(
        F.lit(languages), prior, lambda x, p: (F.coalesce(F.try_element_at("c", x), F.lit(0)) + PRIOR_ROWS * p) / (F.col("rows") + PRIOR_ROWS)
    )
    suffixes = of_suffix.groupBy("suffix").agg(counted, F.sum("n").alias("rows")).select("suffix", smooth(share).alias("p"))
    per_host = counts.groupBy("host", "language").agg(F.sum("count").alias("n"), F.min("suffix").alias("suffix"))
    hosts = per_host.groupBy("host").agg(counted, F.sum("n").alias("rows"), F.min("suffix").alias("own"))
    return hosts.join(suffixes, hosts.own.eqNullSafe(suffixes.suffix)).select("host", smooth(F.col("p")).alias("prior"))


def identified(df: DataFrame, text: Column, declared: Column, host: Column, suffix: Column) -> DataFrame:
    """``df`` with ``language`` and ``confidence`` (its probability); columns of these names are replaced.

    The language is one that a row declares.  Text in any other gets the likeliest of them with a low
    probability.  Nulls say nothing.  Rows without any evidence get the most common language and its share; both
    are null if no row declares a language.
    """
    ensure_text_settings(df.sparkSession)
    made = ("language", "confidence")
    rows = df.select(
        F.struct(*[df[c] for c in df.columns if c not in made], F.lit(0).alias("_")).alias("row"),
        text.alias("text"), declared.alias("language"), host.alias("host"), suffix.alias("suffix"),
    )
    model = learned(rows)
    if not model.languages:
        return rows.select("row.*", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence")).drop("_")
    priors = host_priors(rows, model.languages).withColumnRenamed("host", "known_host")
    place = {name: i for i, name in enumerate(model.languages)}
    wrong = (1 - DECLARED_RIGHT) / max(1, len(place) - 1)

    @F.arrow_udf("struct<language string, confidence double>")
    def decide(texts: pa.Array, declared: pa.Array, prior: pa.Array) -> pa.Array:
        total = np.log(np.array([p or [1 / len(place)] * len(place) for p in prior.to_pylist()]).reshape(len(texts), -1) + 1e-9)
        for i, name in enumerate(declared.to_pylist()):
            if name in place:
                total[i] += np.log(wrong + 1e-12)
                total[i, place[name]] += np.log(DECLARED_RIGHT) - np.log(wrong + 1e-12)
        other = np.full(len(texts), np.log(UNDECLARED)) + np.array([np.log(wrong + 1e-12) * (x in place) for x in declared.to_pylist()])
        for part in b.chunks(texts):
            code, owner, _ = _trigrams(part)
            size = len(part.offsets) - 1
            found = np.column_stack([np.bincount(owner, row[code], size) for row in model.trigram])
            n = np.bincount(owner, minlength=size)
            total[part.first : part.first + size] += found * np.minimum(1, TEXT_WEIGHT / np.maximum(n, 1))[:, None]
        top = np.maximum(total.max(1), other)
        share, best = np.exp(total - top[:, None]), total.argmax(1)
        names = pa.array([model.languages[i] for i in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(share.max(1) / (share.sum(1) + np.exp(other - top)))], ["language", "confidence"])

    joined = rows.join(priors, rows.host.eqNullSafe(priors.known_host), "left")
    return joined.select("row.*", decide("text", rows.language, "prior").alias("found")).select(
        "*", "found.language", "found.confidence"
    ).drop("found", "_")
