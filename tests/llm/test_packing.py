"""Packing: exact round trip of all tokens, and sequences used against the least possible."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm import packing
from telemetra.llm.tokens import token_ids


def test_both_tokenizers_agree():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = "one <|endoftext|>two  <|endoftext|> \n<|endoftext|"
    for text in [special, special + "a" * 5000, "", "Été  à\n\n the <|other|> 12,5 it's ", "a" * 5000 + " b", " " * 3000, "x\n" * 900, "😀 é" * 50]:
        assert token_ids(text, folder).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 50, 5000, 400_000])
def test_plan(size):
    rng = np.random.default_rng(size)
    lengths = np.clip(rng.lognormal(6, 1, size).astype(int), 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    slots = packing.plan(counts)
    places = [(r.sequence + k, r.offset, r.length)
              for _, own in slots.groupby("length")
              for r, end in zip(own.itertuples(), [*own["rank"][1:], counts[own["length"].iloc[0]]])
              for k in range(end - r.rank)]
    assert len(places) == size
    filled = {}
    for sequence, offset, length in sorted(places):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + length
    assert max(filled.values(), default=0) <= 2048
    assert len(filled) <= 1.02 * lengths.sum() / 2048 + 2


def test_round_trip(spark):
    texts = [None, "", "one two", "one two", "word " * 3000, "é" * 4095, "a b c d " * 511 + "a b c"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "z", "x")], "doc_id long, text string, ids string")
    got = packing.packed(df, with_ids=True)
    rows, whole = got.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(got).collect()}
    folder = os.environ["TOKENIZER_DIR"]
    for i, text in [*enumerate(texts), (None, "z")]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert all(r.length == 2048 for r in own[1:])
        found = np.concatenate([whole[r.sequence_id][r.offset : r.offset + r.length] for r in own])
        assert found.tolist() == [*token_ids(text, folder), 0]
    assert packing.packed(df.limit(0)).collect() == []
