"""Linear suffix sorting by Lyndon groups, without recursion or renaming.

The Lyndon word at a suffix reaches to the next smaller suffix.  Suffixes are grouped
by that word: starting from their first symbols, groups are settled from the highest
to the lowest, and each settled group extends the words of the suffixes that its
members' previous-smaller pointers lead to.  The order inside the groups then follows
in one pass, as what is left after a suffix's word is a smaller suffix, already placed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_order(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text``, smallest first."""
    n = len(text)
    members: list[list[int]] = []
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for i, c in enumerate(text):
        by_symbol[c].append(i)
    group = [0] * n
    for c in sorted(by_symbol):
        for i in by_symbol[c]:
            group[i] = len(members)
        members.append(by_symbol[c])
    lower = list(range(-1, len(members) - 1))
    higher = [*range(1, len(members)), -1]
    smaller = [-1] * n
    settled = bytearray(n)
    sizes: list[tuple[int, int]] = []

    now = len(members) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            settled[i] = 1
        if own:
            sizes.append((now, len(own)))
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and settled[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        # Each word that goes on with this group's word gets a group above its old one; more repeats come higher.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, k in times.items():
            moved.setdefault((group[j], -k), []).append(j)
        for (old, _), movers in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new, above = len(members), higher[old]
            members.append(movers)
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new  # some group above is always there: the one being settled
            for j in movers:
                group[j] = new
        now = lower[now]

    place, at = [0] * len(members), n
    for g, size in sizes:
        at -= size
        place[g] = at
    order = [0] * n

    def put(i: int, stop: int) -> None:
        """Place the suffixes whose word ends just before the suffix that was read last."""
        while i != stop:
            g = group[i]
            order[place[g]] = i
            place[g] += 1
            i = smaller[i]

    put(n - 1, -1)
    for r in range(n):
        i = order[r]
        if i:
            put(i - 1, smaller[i])
    return order
