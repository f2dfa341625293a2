"""Suffix arrays and common prefixes against sorting all suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from telemetra.llm import suffix_array as sais


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=70), st.integers(1, 4), st.integers(1, 3))
def test_suffix_array(symbols, repeats, stop):
    s = np.array(symbols * repeats + [0])
    whole = s.tolist()
    order = sorted(range(len(s)), key=lambda i: whole[i:])
    assert sais.suffix_array(s).tolist() == order
    got = sais.common_prefixes(s, np.array(order), s == stop)
    for a, b in zip(order, order[1:]):
        n = 0
        while b + n < len(s) and a + n < len(s) and whole[a + n] == whole[b + n] != stop:
            n += 1
        assert got[b] == n


def test_long_runs():
    s = np.array([2] * 3000 + [1, 2] * 500 + [0])
    assert sais.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())
