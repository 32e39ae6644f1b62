"""Suffix arrays and common prefixes of byte strings that fit into a task."""

from __future__ import annotations

import numpy as np


def _ascending(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the one after it; the last suffix counts as such."""
    result = np.ones(len(text), bool)
    differs = np.flatnonzero(text[:-1] != text[1:])
    # Equal neighbours compare like the next pair that differs.
    following = np.searchsorted(differs, np.arange(len(text) - 1))
    result[:-1] = (text[:-1] < text[1:])[differs[following]]
    return result


def _induced(text: np.ndarray, ascending: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the order of ``seeds``, the leftmost ascending ones."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    order = [-1] * len(text)
    places = ends[text[seeds]]
    # Seeds fill the ends of their letters' buckets, in their own order.
    later = np.arange(len(seeds)) - np.searchsorted(text[seeds], text[seeds], "right")
    for place, seed in zip((places + later).tolist(), seeds.tolist()):
        order[place] = seed
    before = np.concatenate([[-1], text[:-1]])
    # The letter before each position if that suffix descends, or ascends; else -1.
    descends = np.where(np.concatenate([[True], ascending[:-1]]), -1, before).tolist()
    ascends = np.where(np.concatenate([[False], ascending[:-1]]), before, -1).tolist()
    free = (ends - sizes).tolist()
    for position in order:
        if position >= 0:
            letter = descends[position]
            if letter >= 0:
                order[free[letter]] = position - 1
                free[letter] += 1
    free = ends.tolist()
    for at in range(len(order) - 1, -1, -1):
        position = order[at]
        letter = ascends[position]
        if letter >= 0:
            free[letter] -= 1
            order[free[letter]] = position - 1
    return np.array(order)


def _ranked_stretches(text: np.ndarray, ascending: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The rank of each stretch between leftmost ascending suffixes; equal ones share theirs.

    A stretch reaches up to the next one's first letter, inclusive.  Of equal
    letters the descending one is smaller, so no stretch begins another.
    """
    letters = np.append(text * 2 + ascending, 0)
    bits = int(letters.max()).bit_length()
    at_once = max(1, 62 // bits)
    ends = np.append(leftmost[1:], len(text) - 1)
    rank = np.zeros(len(leftmost), np.int64)
    open_, depth = np.arange(len(leftmost)), 0
    while len(open_):
        key = np.zeros(len(open_), np.int64)
        for i in range(depth, depth + at_once):
            at = leftmost[open_] + i
            key = key << bits | np.where(at <= ends[open_], letters[np.minimum(at, len(text))], 0)
        order = np.lexsort((key, rank[open_]))
        open_, key = open_[order], key[order]
        old = rank[open_]
        new_rank = np.append(True, old[1:] != old[:-1])
        new = new_rank | np.append(True, key[1:] != key[:-1])
        at = np.arange(len(open_))
        # A rank is the number of smaller stretches.
        rank[open_] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_rank, at, 0))
        depth += at_once
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        open_ = open_[leftmost[open_] + depth <= ends[open_]]
    return rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in their order, by induced sorting.

    ``text`` holds non-negative integers and ends with its only 0.  Suffixes
    that are smaller than the next one but follow a larger one are sorted
    first: by the stretches of text between them, and where stretches repeat,
    by the suffix array of the sequence of stretches.  All other suffixes
    follow from these in two sweeps.
    """
    ascending = _ascending(text)
    leftmost = np.flatnonzero(ascending[1:] & ~ascending[:-1]) + 1
    if not len(leftmost):
        return np.arange(len(text))[::-1]
    rank = _ranked_stretches(text, ascending, leftmost)
    taken = np.bincount(rank, minlength=len(rank)) > 0
    order = np.argsort(rank) if taken.all() else suffix_array((np.cumsum(taken) - 1)[rank])
    return _induced(text, ascending, leftmost[order])


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """How much each suffix in ``order`` has in common with the one before it.

    Common prefixes are computed in text order: where a suffix and its
    neighbour are preceded by the same letter, theirs is one shorter than that
    of the position before, so only the others are compared letter by letter,
    up to ``longest``.
    """
    neighbour = np.full(len(text), -1)
    neighbour[order[1:]] = order[:-1]
    at = np.arange(len(text))
    compared = (neighbour <= 0) | (at == 0)
    compared[~compared] = text[at[~compared] - 1] != text[neighbour[~compared] - 1]
    starts = np.flatnonzero(compared)
    prefix = np.zeros(len(starts), np.int64)
    open_ = np.flatnonzero(neighbour[starts] >= 0)
    a, b = starts[open_], neighbour[starts[open_]]
    for _ in range(longest):
        inside = np.maximum(a, b) < len(text)
        equal = inside.copy()
        equal[inside] = text[a[inside]] == text[b[inside]]
        open_, a, b = open_[equal], a[equal] + 1, b[equal] + 1
        if not len(open_):
            break
        prefix[open_] += 1
    run = np.cumsum(compared) - 1
    return (prefix[run] - (at - starts[run]))[order]
