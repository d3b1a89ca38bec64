"""Suffix array of a sequence of numbers, built in linear time by grouping.

Suffixes are grouped by a Lyndon prefix.  Groups are taken in descending order:
every suffix of the group extends the prefix of the nearest earlier suffix that
belongs to a lower group, which splits that lower group.  When all groups are
done, each has one prefix and the groups are in order; within a group the order
follows from the suffixes that come after the prefixes, so one ascending pass
puts every suffix in place.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order."""
    n = len(symbols)
    if not n:
        return []
    # A group is a number; `above` and `below` order the groups.
    values = sorted(set(symbols))
    number = {v: g for g, v in enumerate(values)}
    group = [number[s] for s in symbols]
    members: list[set[int]] = [set() for _ in values]
    for i, g in enumerate(group):
        members[g].add(i)
    above = list(range(1, len(values))) + [-1]
    below = list(range(-1, len(values) - 1))
    done = [False] * n
    previous = [-1] * n  # nearest earlier suffix of a lower group

    current = len(values) - 1
    while current >= 0:
        rows = sorted(members[current])
        for i in rows:
            done[i] = True
        extended: dict[int, int] = {}
        for i in rows:
            p = i - 1
            while p >= 0 and done[p]:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        if extended:
            # By old group, then by how often its prefix was extended.
            moved: dict[int, dict[int, set[int]]] = {}
            for p, times in extended.items():
                moved.setdefault(group[p], {}).setdefault(times, set()).add(p)
            for old, by_times in moved.items():
                rest = members[old]
                for some in by_times.values():
                    rest -= some
                after = old
                for times in sorted(by_times):
                    some = by_times[times]
                    if not members[old]:
                        members[old] = some  # the lowest part takes the old place
                        continue
                    new = len(members)
                    members.append(some)
                    above.append(above[after])
                    below.append(after)
                    if above[after] >= 0:
                        below[above[after]] = new
                    above[after] = new
                    for p in some:
                        group[p] = new
                    after = new
        current = below[current]

    lowest = 0
    while below[lowest] >= 0:
        lowest = below[lowest]
    free = [0] * len(members)
    at, g = 0, lowest
    while g >= 0:
        free[g] = at
        at += len(members[g])
        g = above[g]
    order = [-1] * n
    placed = [False] * n
    start = n  # the empty suffix is the lowest
    for i in range(-1, n):
        if i >= 0:
            start = order[i]
        p = start - 1
        while p >= 0 and not placed[p]:
            placed[p] = True
            order[free[group[p]]] = p
            free[group[p]] += 1
            p = previous[p]
    return order


def common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """For each place in ``order``, the symbols shared with the suffix before it."""
    n = len(symbols)
    rank = [0] * n
    for i, s in enumerate(order):
        rank[s] = i
    shared = [0] * n
    length = 0
    for s in range(n):
        r = rank[s]
        if r == 0:
            length = 0
            continue
        other = order[r - 1]
        while s + length < n and other + length < n and symbols[s + length] == symbols[other + length]:
            length += 1
        shared[r] = length
        length = max(0, length - 1)
    return shared
