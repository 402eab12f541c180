"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefix, the longest prefix that is smaller than all
its own suffixes. Groups are taken in descending order: each member finds the nearest suffix
before it that is in a smaller group, over the pointers of members already done, and that
suffix's own prefix grows by the member's. Suffixes that grow alike stay together. A second
pass from the smallest suffix upwards then emits each group's order over the same pointers;
no renamed string is ever sorted recursively.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes in ascending order. The last symbol must be the only smallest."""
    n = len(symbols)
    group, pointer, done = [0] * n, [-1] * n, [False] * n
    members: list[list[int]] = []
    first: dict[int, int] = {}
    for i, s in enumerate(symbols):
        if s not in first:
            first[s] = len(members)
            members.append([])
        group[i] = first[s]
        members[first[s]].append(i)
    # Neighbours in the order of groups; new groups are put right above the one they leave.
    ordered = [first[s] for s in sorted(first)]
    below = dict(zip(ordered[1:], ordered, strict=False))
    above = dict(zip(ordered, ordered[1:], strict=False))
    size = list(map(len, members))

    at: int | None = ordered[-1]
    while at is not None:
        own = [i for i in members[at] if group[i] == at] if len(members[at]) > size[at] else members[at]
        own.sort()
        for i in own:
            done[i] = True
        grown: dict[int, int] = defaultdict(int)
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = pointer[j]
            pointer[i] = j
            if j >= 0:
                grown[j] += 1
        members[at] = own
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in grown.items():
            moved[group[j], times].append(j)
        # The more often a prefix grew, the larger it is: the last one put in stands lowest.
        for old, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            those = moved[old, times]
            if len(those) == size[old]:
                continue
            new = len(members)
            members.append(those)
            size.append(len(those))
            size[old] -= len(those)
            for j in those:
                group[j] = new
            up = above.get(old)
            below[new], above[old] = old, new
            if up is not None:
                above[new], below[up] = up, new
        at = below.get(at)

    start, free = {}, 0
    at = next(g for g in range(len(members)) if size[g] and g not in below)
    while at is not None:
        start[at] = free
        free += size[at]
        at = above.get(at)
    order, placed = [0] * n, [False] * n
    order[0] = n - 1
    placed[n - 1] = True
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            order[start[g]] = s
            start[g] += 1
            placed[s] = True
            s = pointer[s]
    return order
