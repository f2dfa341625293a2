"""Token ids of texts, from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

#: How the vocabulary's texts are cut before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts with a longer run without a space, or of spaces, go to the slower of two equal tokenizers,
#: whose time does not grow with the square of a run.
LONG_RUN = 1000
#: Text that stands for one token of its own, as the vocabulary defines it.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _fast(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _steady(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of a text, with none added at its ends; ``folder`` holds the vocabulary files."""
    text = text or ""
    if " " * LONG_RUN in text or max(map(len, text.split(" "))) > LONG_RUN:
        return np.array(_steady(folder).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return np.array(_fast(folder).encode(text, allowed_special="all"), dtype="<u4")
