"""Suffix arrays by linear grouping.

Suffixes are grouped by their Lyndon prefixes, from the largest group down: each member
hands its prefix to the nearest earlier suffix of a smaller group. The groups are then
emitted in order in one pass, each suffix following the smaller one that ends its prefix.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (integers) in lexicographic order.

    >>> suffix_array(np.frombuffer(b"banana", "uint8")).tolist()
    [5, 3, 1, 0, 4, 2]
    """
    n = len(text)
    if not n:
        return np.empty(0, "int64")
    # Groups lie one after another in the result. A group is named by its first place there,
    # so names compare as groups do; ``starts`` finds the group before a place.
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    names = np.empty(n, "int64")
    names[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    group, previous = names.tolist(), [-1] * n
    members = {h: set(m.tolist()) for h, m in zip(heads.tolist(), np.split(order, heads[1:]))}
    starts = dict(zip([*heads[1:].tolist(), n], heads.tolist()))

    end = n
    while end:
        name = starts[end]
        handed: Counter[int] = Counter()
        for i in sorted(members[name]):
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                handed[j] += 1
        # Suffixes that took this prefix more often are larger: they leave their group first.
        leaving: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in handed.items():
            leaving[-times, group[j]].append(j)
        for (_, old), moved in sorted(leaving.items()):
            rest = members[old]
            if len(moved) < len(rest):
                rest.difference_update(moved)
                new = old + len(rest)
                members[new] = set(moved)
                starts[new + len(moved)], starts[new] = new, old
                for j in moved:
                    group[j] = new
        end = name

    result, front, placed = [0] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        i = (result[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            result[front[group[i]]] = i
            front[group[i]] += 1
            placed[i] = True
            i = previous[i]
    return np.array(result)
