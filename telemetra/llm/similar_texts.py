"""Near-duplicate texts: an exact Jaccard join of word shingles through a token-group matrix.

1. Every text sends out the first part of its shingles in one common order, frequent ones last.  So few
   texts meet at a shingle, however many there are.  Two texts that are similar enough share a known
   number of the sent ones (``needed``).
2. Texts are partitioned into groups: each joins the smallest text with which it shares most of these
   shingles, if the two are really similar.  Large groups of copies fall together here, each text
   after one comparison.
3. The matrix of shingles and groups holds the union of each group's shingles.  A text opens another
   group only if it shares enough of them with that union.  Texts and the groups that they open meet in
   blocks of bounded size, where the shingles of the members are looked up once for all texts.  One
   link to a group is enough, since its members are linked already.

Every comparison counts shingles of the whole texts, so the links are exact up to equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import byte_arrays as b
from telemetra.llm.components import components
from telemetra.llm.work_tables import FILTER_BITS, filter_of, is_set, rows_of, shard_count, written
from telemetra.settings import ensure_text_settings

SHINGLE_WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: One more shared shingle is asked for, and sent, for so many shingles of a text.
PER_EXTRA = 20
#: Shingles of so many texts are frequent: the common order puts them after all others.  The order affects time only.
FREQUENT = 16
#: How many of the most frequent shingles stand last of all.
WIDESPREAD = 100_000
#: About how many shingles of members, and of texts that ask, meet in one block.
BLOCK = 500_000
#: Bytes of texts after which the blocks that have arrived whole are compared.
HELD_BYTES = 8_000_000


def _shingled(texts: b.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = b.words(texts)
    hashes = b.range_hash(b.range_sums(b.lower(texts.data)), words.start, words.end)
    return b.shingles(hashes, words.text, len(texts.offsets) - 1, SHINGLE_WORDS)


def _sent(n: np.ndarray) -> np.ndarray:
    """How many of its n shingles a text sends out."""
    return np.minimum(n, n - -(-PERCENT * n // 100) + 1 + n // PER_EXTRA)


def needed(n: Column) -> Column:
    """Sent shingles that a text of n shingles shares at least with any similar text.

    The other text may be smaller by the similarity and then sends fewer.
    """
    return F.floor(F.floor(n * PERCENT / 100) / PER_EXTRA) + 1


def shared_at_least(n: Column, m: Column) -> Column:
    """Sent shingles that two similar texts of n and m shingles have in common at least.

    What else they share, one of the two has not sent.
    """
    unsent = lambda k: F.greatest(F.lit(0), F.ceil(k * PERCENT / 100) - 1 - F.floor(k / PER_EXTRA))
    return F.ceil((n + m) * PERCENT / (100 + PERCENT)) - F.greatest(unsent(n), unsent(m))


def _short(shingle: np.ndarray, shards: int) -> np.ndarray:
    """Shorter names of shingles, by which they are counted: 32 bits within each shard."""
    return shingle % b.U64(shards << 32)


def profile(rows: DataFrame, shards: int) -> DataFrame:
    """``id`` and ``n`` (distinct shingles) of each text, and ``short`` name and ``n`` (texts) of frequent shingles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in b.chunks(batch["text"]):
                found, begin = _shingled(texts)
                size = len(begin) - 1
                shard = pa.array((np.arange(size) % shards).astype(np.int32))
                ids = batch["id"].slice(texts.first, size)
                yield pa.RecordBatch.from_arrays([shard, pa.nulls(size, pa.binary()), ids, pa.array(np.diff(begin))], names)
                short = _short(found, shards)
                sent = b.dealt_to((short % b.U64(shards)).astype(np.int32), rest=(short // b.U64(shards)).astype(np.uint32))
                none = pa.nulls(len(sent), pa.int64())
                yield pa.RecordBatch.from_arrays([*sent.columns, none, none], names)

    def count(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_null(table["rest"]))
        rest, n = np.unique(b.gathered(table, "rest", np.uint32), return_counts=True)
        rest, n = rest[n >= FREQUENT].astype(np.int64), n[n >= FREQUENT]
        short = pa.array(rest * shards + table["shard"][0].as_py())
        frequent = pa.table({"id": pa.nulls(len(n), pa.int64()), "short": short, "n": n})
        none = pa.nulls(len(texts), pa.int64())
        return pa.concat_tables([pa.table({"id": texts["id"], "short": none, "n": texts["n"]}), frequent])

    names = ["shard", "rest", "id", "n"]
    dealt = rows.mapInArrow(measure, "shard int, rest binary, id long, n long")
    return b.by_shard(dealt, count, "id long, short long, n long")


def shared_shingles(rows: DataFrame, frequent: DataFrame, shards: int) -> DataFrame:
    """``shingle``, ``id`` and ``n`` of each sent shingle that two or more texts send, with the smallest ``leader``.

    ``frequent`` has the ``short`` names of frequent shingles and their number ``n`` of texts.
    """
    often = filter_of(F.col("short") % FILTER_BITS, frequent)
    widespread = frequent.orderBy(F.desc("n"), "short").limit(WIDESPREAD).select("short").toArrow()
    widespread = widespread["short"].to_numpy().view(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for texts in b.chunks(batch["text"]):
                found, begin = _shingled(texts)
                n = np.diff(begin)
                owner = np.repeat(np.arange(len(n)), n)
                late = is_set(often, (found % b.U64(FILTER_BITS)).astype(np.int64)).astype(np.int64)
                late[late > 0] += np.isin(_short(found[late > 0], shards), widespread)
                order = np.argsort(3 * owner + late, kind="stable")
                first = np.arange(len(found)) - begin[owner] < _sent(n)[owner]
                found, owner = found[order][first], owner[first]
                if len(found):
                    own = ids[texts.first : texts.first + len(n)][owner]
                    yield b.dealt(found, shards, id=own, n=n[owner].astype(np.int32))

    def repeated(table: pa.Table) -> pa.Table:
        key, ids = b.gathered(table, "key", np.int64), b.gathered(table, "id", np.int64)
        order = np.lexsort((ids, key))
        key, ids, n = key[order], ids[order], b.gathered(table, "n", np.int32)[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        key, ids, n = key[new], ids[new], n[new]
        begin = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        size = np.diff(begin, append=len(key))
        many = np.repeat(size > 1, size)
        leader = np.repeat(ids[begin], size)
        return pa.table({"shingle": key[many], "id": ids[many], "n": n[many], "leader": leader[many]})

    dealt = rows.where(F.col("id").isNotNull()).mapInArrow(send, "shard int, key binary, id binary, n binary")
    return b.by_shard(dealt, repeated, "shingle long, id long, n int, leader long")


def _links_in_blocks(table: pa.Table) -> pa.RecordBatch:
    """A link from each text that asks to a similar member of its block, if there is one.

    Rows stand in the order of ``block``.
    """
    table = table.combine_chunks()
    block, ids = table["block"].to_numpy(), table["id"].to_numpy()
    asks = table["asks"].to_numpy(zero_copy_only=False)
    sets = [_shingled(texts) for batch in table.to_batches() for texts in b.chunks(batch["text"])]
    size = np.concatenate([np.diff(begin) for _, begin in sets])
    owner = np.repeat(np.arange(len(size)), size)
    key = b.mix(np.concatenate([found for found, _ in sets]) ^ b.mix(block.view(np.uint64))[owner])
    begin, end = np.searchsorted(block, block), np.searchsorted(block, block, side="right")

    asked = asks[owner]
    order = np.argsort(key[~asked])
    held, holder = key[~asked][order], owner[~asked][order]
    low, high = (np.searchsorted(held, key[asked], side=side) for side in ("left", "right"))
    last = np.cumsum(np.where(asks, size, 0))
    pairs = []
    for row in np.flatnonzero(asks):
        own = slice(last[row] - size[row], last[row])
        n = high[own] - low[own]
        at = np.repeat(low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holder[at] - begin[row], minlength=end[row] - begin[row])
        total = size[row] + size[begin[row] : end[row]] - common
        similar = (common > 0) & (100 * common >= PERCENT * total)
        if similar.any():
            pairs.append((row, begin[row] + similar.argmax()))
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])


def linked_to_groups(opened: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from texts to groups they open (``id``, ``group``, ``n``), one a block at most.

    Large groups, and groups that many texts open, are cut into blocks by hashes of the ids.
    """
    blocks_of = lambda df, name: df.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias(name))
    # Written, so that the joins with it can split a large group.
    cut = written(blocks_of(opened, "by_asking").join(blocks_of(members, "by_member"), "group"), "group-blocks")
    own = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    each = lambda parts: F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)
    held = F.transform(each("by_asking"), lambda i: F.xxhash64("group", own("by_member"), i))
    asking = F.transform(each("by_member"), lambda i: F.xxhash64("group", i, own("by_asking")))
    meet = members.join(cut, "group").select("id", F.lit(False).alias("asks"), F.explode(held).alias("block"))
    meet = meet.union(opened.join(cut, "group").select("id", F.lit(True), F.explode(asking)))
    meet = written(meet, "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(w.nbytes for w in waiting) > HELD_BYTES:
                table = pa.Table.from_batches(waiting)
                block = table["block"].to_numpy()
                whole = int(np.searchsorted(block, block[-1]))
                if whole:
                    yield _links_in_blocks(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
        if sum(map(len, waiting)):
            yield _links_in_blocks(pa.Table.from_batches(waiting))

    texts = meet.join(rows_of(rows, meet, "id"), "id").select("block", "asks", "id", "text")
    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def similar_groups(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` (smallest key that links lead to) for each row.

    The key is a whole number.  A null key has no links and a null component.  Rows with the same key
    count as one document that is linked as any of its texts is.  Texts without words have no links.
    """
    ensure_text_settings(df.sparkSession)
    rows = df.select(df[key].cast("long").alias("id"), df[text].alias("text"))
    shards = 4 * shard_count(df)
    measured = written(profile(rows, shards), "shingle-profile")
    frequent = measured.where("short is not null")
    shared = written(shared_shingles(rows, frequent, shards), "shared-shingles")

    # The smallest text that shares most with a text leads it, if it can be similar at all.
    shares = shared.groupBy("id", "leader").agg(F.count("*").alias("both"), F.first("n").alias("n"))
    leaders = shares.groupBy("id").agg(
        F.max_by(F.struct("leader", "both", "n"), F.struct("both", -F.col("leader"))).alias("best")
    ).select("id", "best.*")
    leaders = written(leaders, "leaders")
    led = leaders.where((F.col("id") != F.col("leader")) & (F.col("both") >= needed(F.col("n"))))
    led = led.select("id", F.col("leader").alias("group"), "n")
    alone = led.groupBy("group").agg(F.max("n").alias("n")).select(F.col("group").alias("id"), "group", "n")
    first = written(linked_to_groups(led, alone, rows), "links-to-leaders")

    members = leaders.select("id", "n").join(components(first).toDF("id", "group"), "id", "left")
    members = written(members.select("id", "n", F.coalesce("group", "id").alias("group")), "group-members")
    grouped = shared.select("shingle", "id").join(members, "id")
    split = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = written(grouped.join(split.select("shingle"), "shingle", "left_semi"), "token-groups")

    matrix = grouped.select("shingle", F.col("group").alias("other")).distinct()
    visits = grouped.join(matrix, "shingle").where("other < group").groupBy("id", F.col("other").alias("group")).agg(
        F.count("*").alias("bound"), F.first("n").alias("n")
    )
    sizes = members.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    opened = visits.where(F.col("bound") >= needed(F.col("n"))).join(sizes, "group")
    opened = opened.where((100 * F.col("n") >= PERCENT * F.col("least")) & (100 * F.col("most") >= PERCENT * F.col("n")))
    # Among the sizes of a group's texts, the smallest or the largest that can be similar asks for the fewest;
    # rounding can make a size between them ask for two less.
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * PERCENT / 100))
    largest = F.least(F.col("most"), F.floor(F.col("n") * 100 / PERCENT))
    spare = F.when(smallest == largest, 0).otherwise(2)
    enough = [F.col("bound") + spare >= shared_at_least(F.col("n"), size) for size in (smallest, largest)]
    opened = opened.where(enough[0] | enough[1])
    opened = written(opened.select("id", "group", "n"), "opened-groups")
    second = written(linked_to_groups(opened, members, rows), "links-to-groups")

    found = components(first.union(second)).select(F.col("node").alias("id"), "component")
    sizes = measured.where("short is null").select("id", F.col("n").alias("n_shingles"))
    return sizes.join(found, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
