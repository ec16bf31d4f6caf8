"""Suffix arrays of many short texts at once, by linear grouping.

Suffixes are grouped by their Lyndon prefix. Groups are taken in descending order; each
member points to the nearest suffix before it that lies in a lower group, and that suffix
moves to the upper end of its own group. The finished groups are then filled in ascending
order of suffixes: a suffix settles all those that end where it begins. No suffix is ever
renamed or compared with another. The texts do not depend on one another, so each step
handles one group, or one suffix, of every text in a few array operations.
"""

from __future__ import annotations

import numpy as np

from nightledger._workers import ship_by_value

ship_by_value(__name__)


def suffix_arrays(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The suffixes of each text in ascending order, as positions in ``symbols``.

    ``starts`` holds where each text begins, and the total length. The last symbol of a text
    must be smaller than all its others. Every text's suffixes stand where the text stands.
    """
    base, end = starts[:-1], starts[1:]
    group, before = _grouped(symbols.astype(np.int64), base, end)
    return _filled(group, before, base, end)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _grouped(symbols: np.ndarray, base: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's final group, named by the first rank it takes, and its pointer to the
    nearest earlier suffix of a lower group (below the text's start if there is none)."""
    n = len(symbols)
    text = np.repeat(np.arange(len(base)), end - base)
    key = text * (int(symbols.max()) + 1) + symbols
    order = np.argsort(key, kind="stable")
    first = _runs(key[order])
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, np.diff(np.append(first, n)))
    stop = np.zeros(n, np.int64)  # where the group that starts at a rank ends
    stop[first] = np.append(first[1:], n)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before = np.arange(n) - 1
    low, high = base, end.copy()
    while len(high):
        current = group[order[high - 1]]
        sizes = high - current
        slots = np.repeat(current - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        members = order[slots]
        floor, own = np.repeat(low, sizes), np.repeat(current, sizes)
        target = members - 1
        open_ = np.flatnonzero(target >= floor)
        while len(open_):
            open_ = open_[group[target[open_]] >= own[open_]]
            target[open_] = before[target[open_]]
            open_ = open_[target[open_] >= floor[open_]]
        before[members] = target
        moved, times = np.unique(target[target >= floor], return_counts=True)
        if len(moved):
            _raise(moved, times, group, stop, order, rank)
        alive = current > low
        low, high = low[alive], current[alive]
    return group, before


def _raise(moved: np.ndarray, times: np.ndarray, group: np.ndarray, stop: np.ndarray, order: np.ndarray,
           rank: np.ndarray) -> None:
    """Move suffixes to the upper end of their groups, those pointed to more often higher."""
    old = group[moved]
    by = np.lexsort((times, old))
    moved, times, old = moved[by], times[by], old[by]
    first = _runs(old)
    counts = np.diff(np.append(first, len(old)))
    ends = stop[old[first]]
    slots = np.repeat(ends - counts - first, counts) + np.arange(len(old))
    stop[old[first]] = ends - counts
    vacated = rank[moved]
    held = order[slots]
    taken = np.zeros(0, np.int64)
    leaving = held[~np.isin(held, moved, assume_unique=True)]
    if len(leaving):
        taken = np.sort(vacated[~np.isin(vacated, slots, assume_unique=True)])
        order[taken] = leaving
        rank[leaving] = taken
    order[slots] = moved
    rank[moved] = slots
    new = np.flatnonzero(np.concatenate(([True], (old[1:] != old[:-1]) | (times[1:] != times[:-1]))))
    size = np.diff(np.append(new, len(old)))
    group[moved] = np.repeat(slots[new], size)
    stop[slots[new]] = slots[new] + size


def _filled(group: np.ndarray, before: np.ndarray, base: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order the suffixes within their groups."""
    result = np.full(len(group), -1)
    free = np.arange(len(group))  # next free rank of the group that starts at a rank
    placed = np.zeros(len(group), bool)
    result[base] = end - 1
    placed[end - 1] = True
    low, at, last = base, base.copy(), end
    while len(at):
        suffix, floor = result[at] - 1, low
        while True:
            settles = suffix >= floor
            settles[settles] = ~placed[suffix[settles]]
            suffix, floor = suffix[settles], floor[settles]
            if not len(suffix):
                break
            into = group[suffix]
            result[free[into]] = suffix
            free[into] += 1
            placed[suffix] = True
            suffix = before[suffix]
        at = at + 1
        alive = at < last
        if not alive.all():
            low, at, last = low[alive], at[alive], last[alive]
    return result
