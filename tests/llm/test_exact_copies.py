"""Exact copies against grouping by the whole text.  The texts are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from telemetra.llm import exact_copies as ec


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), key is None, key))
    out = []
    for text, members in groups.items():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        stays = True
        for m in members:
            kept = stays and m == best
            stays = stays and not kept
            out.append((m[2], best[2], len(members), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(map(repr, out))


@pytest.mark.parametrize("block_bytes", [3, 16_384])
def test_equals_grouping_by_text(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ec, "BLOCK_BYTES", block_bytes)
    draw = random.Random(4)
    texts = ["".join(draw.choice("ab \n") for _ in range(draw.randrange(14))) for _ in range(250)]
    texts += ["abc" * 7, "abc" * 6, "abc" * 5 + "abd", "xyz" * 9, "é😀é😀é", "é😀é😀", " \xa0", "", None]
    rows = [*enumerate(texts), *[(900 + i, "abc " * 7) for i in range(60)]]
    # Repeated rows, a repeated key with other texts, and rows without a key.
    rows += [(3, texts[3]), (5, "a b"), (5, "ab "), (5, "ab"), (None, "a b"), (None, "no key"), (None, "no key"), (900, "abc " * 7)]
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, name string, level int")
    assert sorted(repr(tuple(r)) for r in ec.exact_copies(df).collect()) == expected(rows)


def test_without_rows(spark):
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
