"""Texts of an Arrow batch as one byte array, with hashes of their words, shingles and windows.

Words are runs of bytes other than the six ASCII white-space characters; hashes ignore the case of
A to Z where asked.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

U64 = np.uint64
#: Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1_000_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20_110).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_STEP = U64(0x9E3779B97F4A7C15 | 1)
_BACK = U64(pow(int(_STEP), -1, 2**64))


class Texts(NamedTuple):
    """Text i is ``data[offsets[i]:offsets[i + 1]]`` and row ``first + i`` of its batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int


class Words(NamedTuple):
    """Byte range and text number of each word, in order."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def _whole(column: pa.Array) -> Texts:
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64), 0)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0], 0)


def chunks_together(*columns: pa.Array) -> Iterator[tuple[Texts, ...]]:
    """The same rows of several text columns, in pieces of bounded size; null texts count as empty."""
    whole = [_whole(c) for c in columns]
    total, at = sum(t.offsets for t in whole), 0
    while at < len(columns[0]):
        end = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_BYTES, side="right")) - 1)
        yield tuple(Texts(t.data[t.offsets[at] : t.offsets[end]], t.offsets[at : end + 1] - t.offsets[at], at) for t in whole)
        at = end


def chunks(column: pa.Array) -> Iterator[Texts]:
    return (texts for (texts,) in chunks_together(column))


def lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(texts: Texts) -> Words:
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~_SPACE[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(start, end, np.searchsorted(texts.offsets, start, side="right") - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


@lru_cache(maxsize=2)
def _powers(step: int, size: int) -> np.ndarray:
    out = np.full(size, U64(step))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(step: U64, size: int) -> np.ndarray:
    return _powers(int(step), 1 << max(20, int(size).bit_length()))[:size]


def range_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hash`` takes the hash of any range."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODES[data] * powers(_STEP, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hash of ``data[start:end]`` for each start and end."""
    return mix((sums[end] - sums[start]) * powers(_BACK, len(sums))[start])


def shingles(word_hash: np.ndarray, text: np.ndarray, n_texts: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` neighbouring words by text, and where each text's hashes begin.

    A text with fewer words gives one hash of them all; a text without words gives none.
    """
    size = np.bincount(text, minlength=n_texts)
    begin = np.cumsum(size) - size
    padded = np.concatenate([word_hash, np.zeros(width, U64)])
    total = np.zeros(len(word_hash), U64)
    left = np.minimum(size, width)[text] if len(text) else np.zeros(0, int)
    for k in range(width):
        total = total * _STEP + np.where(k < left, padded[k : k + len(word_hash)], U64(0)) + U64(1)
    whole = np.arange(len(text)) - begin[text] <= np.maximum(size - width, 0)[text] if len(text) else np.zeros(0, bool)
    found, owner = mix(total[whole]), text[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(n_texts + 1))


def _packed(rows: np.ndarray) -> bytes:
    return rows.nbytes.to_bytes(8, "little") + pa.compress(rows.tobytes(), codec="zstd", asbytes=True)


def dealt(key: np.ndarray, shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """A row per shard that has keys: its number and, as bytes, the key and columns of its entries.

    Columns of text have two dimensions, a row of bytes for each entry; they are packed, and ``gathered_text``
    reads them.
    """
    return dealt_to((key % U64(shards)).astype(np.int32), key=key, **columns)


def dealt_to(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """What ``dealt`` makes, for entries whose shards are known."""
    order = np.argsort(shard, kind="stable")
    shard, columns = shard[order], {k: v[order] for k, v in columns.items()}
    begin = np.flatnonzero(np.diff(shard, prepend=-1))
    end = [*begin[1:], len(shard)]
    # Bytes of the same weight stand together, which compresses well.
    planes = lambda v: _packed(v) if v.ndim == 2 else v.view(np.uint8).reshape(len(v), -1).T.tobytes()
    cut = lambda v: pa.array([planes(v[a:b]) for a, b in zip(begin, end)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[begin], pa.int32()), *map(cut, columns.values())], ["shard", *columns]
    )


def gathered(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """All entries of a column that ``dealt`` made."""
    width = np.dtype(dtype).itemsize
    parts = [np.frombuffer(v, np.uint8).reshape(width, -1).T for v in table[name].to_pylist() if v]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel() if parts else np.zeros(0, dtype)


def gathered_text(table: pa.Table, name: str, width: int) -> np.ndarray:
    """All entries of a column of text that ``dealt`` made, ``width`` bytes each."""
    unpacked = lambda v: pa.decompress(v[8:], int.from_bytes(v[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(b"".join(unpacked(v) for v in table[name].to_pylist() if v), np.uint8).reshape(-1, width)


def by_shard(df: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on all rows of each shard."""
    return df.groupBy("shard").applyInArrow(work, schema)
