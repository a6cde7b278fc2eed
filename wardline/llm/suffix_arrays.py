"""Suffix arrays of texts laid end to end, and the length that neighbours in them have in common."""

from __future__ import annotations

import numpy as np

POSITION_BITS = 21  # two ranks and a place are sorted as one 64-bit number


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The places where ``wanted`` is true, in the order of the ``depth`` bytes from each; ties go by place.

    Larsson and Sadakane's refinement: suffixes that agree on h bytes form a group, which is sorted by the
    group of the suffix h bytes further on; then its parts agree on 2h.  Suffixes alone in their group
    rest, and so do those on which no wanted place depends any more.
    """
    n = len(data)
    present = np.flatnonzero(np.bincount(data, minlength=256))
    code = np.zeros(256, np.uint64)
    code[present] = np.arange(1, len(present) + 1)
    bits = int(len(present)).bit_length()
    h = min((63 - POSITION_BITS) // bits, depth)
    steps = []
    while h + sum(steps) < depth:
        steps.append(min(h + sum(steps), depth - h - sum(steps)))
    needed = [wanted]
    for step in reversed(steps):
        before = needed[-1].copy()
        before[step:] |= needed[-1][:n - step]
        needed.append(before)
    needed.reverse()

    padded = np.concatenate([code[data], np.zeros(h, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(h):
        key = (key << np.uint64(bits)) | padded[k:k + n]
    low, one = np.uint64((1 << POSITION_BITS) - 1), np.uint64(POSITION_BITS)
    key = np.sort(((key << one) | np.arange(n, dtype=np.uint64))[needed[0]])
    place = (key & low).astype(np.int64)
    key >>= one
    rank = np.zeros(n + 1, np.uint64)  # how many suffixes come before the group, from 1; 0 beyond the end
    tied = np.zeros(n, bool)

    def regroup(key: np.ndarray, place: np.ndarray, base: np.ndarray | None) -> None:
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        start = first + 1 if base is None else base[first]
        rank[place] = np.repeat(start, size)
        tied[place] = np.repeat(size > 1, size)

    if len(key):
        regroup(key, place, None)
    for step, need in zip(steps, needed[1:]):
        at = np.flatnonzero(tied & need)
        if not len(at):
            break
        key = np.sort((rank[at] << np.uint64(2 * POSITION_BITS)) | (rank[np.minimum(at + step, n)] << one)
                      | at.astype(np.uint64))
        place = (key & low).astype(np.int64)
        group = key >> np.uint64(2 * POSITION_BITS)
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        inside = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
        regroup(key >> one, place, group + inside.astype(np.uint64))
    at = np.flatnonzero(wanted)
    return (np.sort((rank[at] << one) | at.astype(np.uint64)) & low).astype(np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """By place in ``order``: how many bytes a suffix shares with the one before it, up to ``most``.

    ``order`` holds runs of places, the first of each in ``starts``, sorted by at least ``most`` bytes.
    Kasai's rule: the suffix one byte further on shares at most one byte less with its own neighbour, so it
    is compared from there on.  All runs are walked side by side.  The rule needs the byte after the
    neighbour to be in ``order`` too, and suffixes that differ within ``most`` bytes; else it starts anew.
    """
    n = len(data)
    before, listed = np.full(n + 1, n), np.zeros(n + 2, bool)
    before[order[1:]] = order[:-1]
    listed[order] = True
    words = np.concatenate([data, np.zeros(most + 9, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):  # eight bytes from each place as one number
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    shared = np.zeros(n, np.int64)
    gaps = np.flatnonzero(~listed[:n + 1])
    length = gaps[np.searchsorted(gaps, starts)] - starts
    length = np.minimum(length, np.diff(np.append(starts, n)))
    by_length = np.argsort(-length, kind="stable")
    starts, length = starts[by_length], length[by_length]
    found, last = np.zeros(len(starts), np.int64), np.full(len(starts), n)
    for k in range(int(length.max(initial=0))):
        walking = int(np.searchsorted(-length, -k, "left"))  # runs of more than k places
        at = starts[:walking] + k
        other, last, found = before[at], last[:walking], found[:walking]
        holds = (other == last + 1) | ((found < most) & listed[last + 1])
        found = np.where(holds & (other < n), np.maximum(found - 1, 0), 0)
        limit = np.where(other < n, np.minimum(n - np.maximum(at, other), most), 0)
        going = np.flatnonzero(found < limit)
        while len(going):
            differ = words[at[going] + found[going]] ^ words[other[going] + found[going]]
            same = np.full(len(going), 8)
            some = np.flatnonzero(differ)
            if len(some):
                same[some] = sum((differ[some] < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(1, 8))
            found[going] = np.minimum(found[going] + same, limit[going])
            going = going[(same == 8) & (found[going] < limit[going])]
        shared[at] = found
        last = other
    return shared[order]
