"""Suffix arrays by induced sorting, and permuted common prefixes, in whole-array steps.

A suffix is small (S) if it is less than the next one and large (L) otherwise; an S suffix after an L
suffix is leftmost-small.  Sorting those alone induces the order of all others: a scan places each L
suffix by the suffix after it, a second scan each S suffix.  A scan works on stretches of the array in
which no suffix places another of the same stretch.
"""

from __future__ import annotations

import numpy as np

_STRETCH = 1 << 16


def _small(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the next; the last symbol is the unique smallest one."""
    rises = np.append(s[:-1] < s[1:], True)
    decides = np.append(s[:-1] != s[1:], True)
    at = np.where(decides, np.arange(len(s)), len(s))
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _ranks(c: np.ndarray) -> np.ndarray:
    """How often each symbol stands earlier in ``c``."""
    if not len(c):
        return np.zeros(0, np.int64)
    order = c.argsort(kind="stable")
    own, count = c[order], np.arange(len(c))
    begin = count.copy()
    begin[1:][own[1:] == own[:-1]] = 0
    out = np.empty(len(c), np.int64)
    out[order] = count - np.maximum.accumulate(begin)
    return out


def _scan(sa: np.ndarray, s: np.ndarray, wanted: np.ndarray, place: np.ndarray) -> None:
    """Place the wanted suffixes from left to right, each at the next place of its first symbol."""
    n, at, size = len(sa), 0, 64
    while at < n:
        end = min(n, at + size)
        before = sa[at:end] - 1
        use = ((before >= 0) & wanted[np.maximum(before, 0)]).nonzero()[0]
        before = before[use]
        c = s[before]
        to = place[c] + _ranks(c)
        inside = to[to < end]
        if len(inside):
            end = int(inside.min())
            keep = use < end - at
            before, c, to = before[keep], c[keep], to[keep]
        sa[to] = before
        place[c] = to + 1  # the last use of a symbol has its highest place
        size = min(_STRETCH, 2 * size) if not len(inside) else max(64, 2 * (end - at))
        at = end


def _induced(s: np.ndarray, small: np.ndarray, starts: np.ndarray, n_symbols: int) -> np.ndarray:
    """All suffixes in the order that the given order of leftmost-small ones induces."""
    n, size = len(s), np.bincount(s, minlength=n_symbols)
    tail = np.cumsum(size)
    c = s[starts]
    own = np.bincount(c, minlength=n_symbols)
    sa = np.full(n, -1, np.int32 if n < 2**31 else np.int64)
    sa[tail[c] - own[c] + _ranks(c)] = starts
    _scan(sa, s, ~small, tail - size)
    sa[small[sa] & (sa >= 0)] = -1
    sa[0] = n - 1
    # The second scan is the first one seen from the right.
    mirrored, place = sa[::-1], n - tail
    _scan(mirrored, s, small & (np.arange(n) < n - 1), place)
    return sa


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``s`` in order.  ``s`` ends with 0, which stands nowhere else."""
    n, n_symbols = len(s), int(s.max()) + 1
    # Scans read symbols in no order, so small arrays are much faster.
    s = s.astype(np.uint16 if n_symbols <= 1 << 16 else np.int32 if n_symbols < 2**31 else np.int64)
    small = _small(s)
    first = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(first) < 2:
        return _induced(s, small, first, n_symbols)
    is_first = np.zeros(n, bool)
    is_first[first] = True
    sa = _induced(s, small, first, n_symbols)
    order = sa[is_first[sa]]
    # Name the substrings between leftmost-small places by their order; equal ones share a name.
    length = np.zeros(n, np.int64)
    length[first] = np.diff(first, append=n - 1) + 1
    left, right = order[:-1], order[1:]
    same = length[left] == length[right]
    check, k = np.flatnonzero(same), 0
    while len(check):
        equal = s[left[check] + k] == s[right[check] + k]
        same[check[~equal]] = False
        k += 1
        check = check[equal & (length[left[check]] > k)]
    name = np.zeros(n, np.int64)
    name[order] = np.concatenate([[0], np.cumsum(~same)])
    order = first[suffix_array(name[first])] if same.any() else order
    return _induced(s, small, order, n_symbols)


def common_prefixes(s: np.ndarray, sa: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each place, the symbols its suffix shares with the one before it in order.

    Prefixes end before places marked in ``stop``.  Only where the symbols before the two suffixes
    differ must they be compared; elsewhere the prefix is one shorter than at the place before.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    here = np.arange(1, n)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (s[here - 1] == s[before[1:] - 1]) & ~stop[here - 1]
    compared = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    active, k = compared[before[compared] >= 0], 0
    while len(active):
        a, b = active + k, before[active] + k
        ok = np.maximum(a, b) < n
        active, a, b = active[ok], a[ok], b[ok]
        active = active[(s[a] == s[b]) & ~stop[a]]
        k += 1
        length[active] = k
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return np.maximum(0, length[source] - (np.arange(n) - source))
