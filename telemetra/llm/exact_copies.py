"""Exact copies of texts, found by naming their blocks with whole numbers.

Texts are cut into blocks of fixed size.  All blocks are sorted, and each gets a number, the same one
for equal blocks only.  Two neighbouring numbers then count as one block and are sorted and named in
the same way, until a text has a single number.  Two texts are equal exactly if they are so after the
same number of rounds, with the same number.  All steps are SQL functions and shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm import text_columns as t
from telemetra.llm.work_tables import shard_count, written

BLOCK_BYTES = 16_384
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def named(rows: DataFrame, value: list[str], parts: int) -> DataFrame:
    """``rows`` with a number ``name`` in place of the columns ``value``, equal for equal values only.

    A hash deals the values to buckets, and their order in the bucket numbers them.  Each bucket is
    sorted in parts first, from which one row for each value goes on, so that rows with one frequent
    value are spread over ``parts`` tasks.
    """
    others = [c for c in rows.columns if c not in value]
    # Never null, so that the join adds no filters and both of its sides read the same shuffle.
    own = lambda columns: F.coalesce(F.pmod(F.xxhash64(*columns), F.lit(parts)), F.lit(0))
    dealt = rows.withColumns({"bucket": own(value), "part": own(others)})
    here = Window.partitionBy("bucket", "part")
    dealt = dealt.withColumn("nth", F.row_number().over(here.orderBy(*value, *others)))
    dealt = dealt.withColumn("place", F.rank().over(here.orderBy(*value)))
    order = F.rank().over(Window.partitionBy("bucket").orderBy(*value)).cast("long")
    names = dealt.where("nth = place").select("bucket", "part", "place", (order * parts + F.col("bucket")).alias("name"))
    return dealt.join(names, ["bucket", "part", "place"]).select(*others, "name")


def identities(rows: DataFrame, parts: int) -> DataFrame:
    """``row``, how many ``times`` it occurs, and the ``level`` and ``name`` that only equal texts share.

    ``rows`` has ``row``, its number ``n`` of blocks, and ``blocks``.
    """
    level, done = 0, []
    blocks = rows.select("row", "n", F.lit(1).cast("long").alias("times"), F.posexplode("blocks").alias("i", "block"))
    names = written(named(blocks, ["block"], parts), "block-names")
    while True:
        done.append(names.where("n = 1").select("row", "times", F.lit(level).alias("level"), "name"))
        if (names.agg(F.max("n")).first()[0] or 1) == 1:
            break
        even = F.col("i") % 2 == 0
        pairs = names.where("n > 1").groupBy("row", F.shiftright("i", 1).alias("i"), F.shiftright(F.col("n") + 1, 1).alias("n")).agg(
            F.sum(F.when(even, F.col("times"))).alias("times"),
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.max(F.when(~even, F.col("name"))).alias("right"),
        )
        level, names = level + 1, written(named(pairs, ["left", "right"], parts), "block-names")
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found.groupBy("row", "level", "name").agg(F.sum("times").alias("times"))


def exact_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are equal if they are so without white space; null counts as empty.  Of equal texts the row
    with the most code points stays, then the one with the smallest key, a missing key last.  Of rows
    that agree in all of this, one stays.
    """
    parts = shard_count(df)
    cut = lambda content, n: F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.substring(content, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))
    )
    size = lambda content: F.greatest(F.lit(1), F.ceil(F.octet_length(content) / BLOCK_BYTES).cast("int"))
    row = lambda content: F.struct(
        df[key].alias("id"), F.length(F.coalesce(df[text], F.lit(""))).alias("chars"), F.sha2(content, 256).alias("sha256")
    )
    made = t.bound(
        without_white_space(df[text]).cast("binary"),
        lambda c: F.struct(row(c).alias("row"), size(c).alias("n"), cut(c, size(c)).alias("blocks")),
    )
    found = written(identities(df.select(F.inline(F.array(made))), parts), "text-names")
    first = F.min(F.struct(-F.col("row.chars"), F.col("row.id").isNull(), F.col("row.id").alias("id")))
    groups = found.groupBy("level", "name").agg(F.sum("times").alias("group_size"), first.alias("best"))
    groups = written(groups.where("group_size > 1").select("level", "name", "group_size", "best"), "copy-groups")
    told = found.join(groups, ["level", "name"], "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    alone = F.col("best").isNull()
    stays = alone | (F.col("best.id").eqNullSafe(F.col("row.id")) & (F.col("best.col1") == -F.col("row.chars")))
    return told.select(
        F.col("row.id").alias(key),
        F.when(alone, F.col("row.id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (stays & (F.col("copy") == 1)).alias("kept"),
        F.col("row.sha256").alias("text_sha256"),
    )
