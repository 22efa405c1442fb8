"""Suffix arrays by linear grouping.

Suffixes are grouped by their longest Lyndon prefix. Groups are refined from the highest to
the lowest: each suffix of a finished group tells the nearest smaller suffix before it that
the group's prefix follows there. Afterwards one pass over the groups writes the order, so
no ranks have to be renamed round after round.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The start positions of all suffixes of ``symbols`` in lexicographic order."""
    n = len(symbols)
    if not n:
        return []
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * n
    start = 0
    for k, i in enumerate(order):
        if k and symbols[i] != symbols[order[k - 1]]:
            start = k
        place[i], group[i], last[start] = k, start, k
    before = [-1] * n
    end = n - 1
    while end >= 0:
        first = group[order[end]]
        members = sorted(order[first:end + 1])
        for i in members:
            p = i - 1
            while p >= 0 and group[p] > first:
                p = before[p]
            # A neighbour of the same group has found its own smaller suffix already.
            before[i] = before[p] if p >= 0 and group[p] == first else p
        follows = defaultdict(list)
        for p, times in Counter(before[i] for i in members).items():
            if p >= 0:
                follows[times].append(p)
        for times in sorted(follows, reverse=True):
            moved = defaultdict(list)
            for p in follows[times]:
                moved[group[p]].append(p)
            for g, suffixes in moved.items():
                if len(suffixes) == last[g] - g + 1:
                    continue
                stop = last[g]
                for p in suffixes:
                    other, at = order[last[g]], place[p]
                    order[at], order[last[g]] = other, p
                    place[other], place[p] = at, last[g]
                    last[g] -= 1
                fresh = last[g] + 1
                last[fresh] = stop
                for p in suffixes:
                    group[p] = fresh
        end = first - 1
    out, done = [-1] * n, [False] * n
    free = list(range(n))

    def put(i: int) -> None:
        while i >= 0 and not done[i]:
            out[free[group[i]]] = i
            free[group[i]] += 1
            done[i] = True
            i = before[i]

    put(n - 1)
    for k in range(n):
        put(out[k] - 1)
    return out
