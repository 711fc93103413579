"""Packs many pieces into few bins of equal size by bin completion.

The work is done on a histogram: how many pieces there are of each length. Its size
depends on the bins' capacity, not on the number of pieces. A plan is a list of
``(lengths in a bin, number of such bins)``.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

Plan = list[tuple[tuple[int, ...], int]]

# Fillings that the search may look at before it settles for the best plan so far.
SEARCH_STEPS = 5_000


def bins_in(plan: Plan) -> int:
    return sum(times for _, times in plan)


def least_bins(counts: np.ndarray) -> int:
    """A number of bins that no plan can go below; ``counts[n]`` pieces have length ``n``."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    pieces, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    best = -(-int(total[-1]) // capacity)
    for small in range(1, half + 1):  # pieces under this length are left out
        single = int(pieces[-1] - pieces[capacity - small])
        large = int(pieces[capacity - small] - pieces[half])
        room = large * capacity - int(total[capacity - small] - total[half])
        rest = int(total[half] - total[small - 1]) - room
        best = max(best, single + large + max(0, -(-rest // capacity)))
    return best


def best_fit(counts: np.ndarray) -> Plan:
    """Put every piece, longest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    rooms: list[int] = []
    open_bins: dict[int, dict[tuple[int, ...], int]] = {}

    def add(bin_: tuple[int, ...], times: int, room: int) -> None:
        if times:
            if room not in open_bins:
                open_bins[room] = {}
                insort(rooms, room)
            open_bins[room][bin_] = open_bins[room].get(bin_, 0) + times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                add((length,) * each, left // each, capacity - each * length)
                add((length,) * (left % each), int(left % each > 0), capacity - left % each * length)
                break
            room = rooms[at]
            bin_, times = open_bins[room].popitem()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
            used = min(left, times)
            add(bin_, times - used, room)
            add((*bin_, length), used, room - length)
            left -= used
    return [(bin_, times) for bins in open_bins.values() for bin_, times in bins.items()]


def _dominated(chosen: tuple[int, ...], others: int, waste: int) -> bool:
    """Whether one of the ``others`` (a bit for each length) could take the place of some chosen pieces, or the waste.

    The pieces that it replaces fit wherever it would have gone, so the exchange never takes more bins.
    """
    single = several = 0  # sums of one piece, and of more
    for length in chosen:
        several |= (several | single) << length
        single |= 1 << length
    longer, width = (1 | single | several) << 1, 1
    while waste and width < waste:
        longer |= longer << min(width, waste - width)
        width *= 2
    return bool((several | (longer if waste else 0)) & others)


def fillings(counts: np.ndarray, most_waste: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """All undominated ways to fill a bin around the largest piece, as ``(waste, lengths)``, least waste first.

    Ways that waste more than ``most_waste`` are left out. Each dominated way gives
    None, so that the caller can count the work.
    """
    largest = int(np.flatnonzero(counts)[-1])
    room = len(counts) - 1 - largest
    left = counts[: room + 1].copy()
    if largest <= room:
        left[largest] -= 1
    lengths = np.flatnonzero(left)[::-1].tolist()
    number = [min(int(left[n]), room // n) for n in lengths]
    sums = [1]  # for each length, a bit for every sum of pieces that are not longer
    for length, n in zip(reversed(lengths), reversed(number)):
        reached, step = sums[-1], 1
        while n:
            step = min(step, n)
            reached |= reached << step * length
            n, step = n - step, 2 * step
        reached &= (2 << room) - 1
        sums.append(sums[-1] if reached == sums[-1] else reached)  # equal numbers share their memory
    sums.reverse()

    def choose(at: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        while total and sums[at] >> total & 1:
            for times in range(min(number[at], total // lengths[at]), 0, -1):
                if sums[at + 1] >> (total - times * lengths[at]) & 1:
                    for rest in choose(at + 1, total - times * lengths[at]):
                        yield (lengths[at],) * times + rest
            at += 1

    for waste in range(min(most_waste, room) + 1):
        if sums[0] >> (room - waste) & 1:
            for chosen in choose(0, room - waste):
                others = sum(1 << length for length, n in zip(lengths, number) if n > chosen.count(length))
                yield None if _dominated(chosen, others, waste) else (waste, (largest, *chosen))


def _branches(left: np.ndarray, most_waste: int) -> Iterator[tuple[np.ndarray, int, tuple[int, ...], int] | None]:
    """Each filling as often as the pieces and the waste allow, then each less often, down to once."""
    for again in (False, True):
        for found in fillings(left, most_waste):
            if not found:
                yield None
                continue
            waste, chosen = found
            uses = np.bincount(chosen, minlength=len(left))
            times = int((left[uses > 0] // uses[uses > 0]).min())
            times = min(times, most_waste // waste) if waste else times
            if not again:
                yield uses, waste, chosen, times
            while again and times > 1:
                times //= 2
                yield uses, waste, chosen, times


def complete_bins(counts: np.ndarray, steps: int = SEARCH_STEPS) -> Plan:
    """A plan with few bins for ``counts[n]`` pieces of length ``n``; bins hold ``len(counts) - 1``.

    The best-fit plan is the first incumbent. Branch and bound then completes bins
    around the largest piece left, and gives up a branch once its waste rules out a
    better plan. It ends at a plan that is proven smallest or after ``steps`` fillings.
    """
    counts = np.asarray(counts, np.int64)
    best = best_fit(counts)
    capacity, total, least = len(counts) - 1, int(counts @ np.arange(len(counts))), least_bins(counts)
    if bins_in(best) <= least:
        return best
    most_waste = (bins_in(best) - 1) * capacity - total  # of a better plan
    stack = [(counts, [], 0, _branches(counts, most_waste))]
    while stack and steps:
        left, plan, waste, branches = stack[-1]
        steps -= 1
        try:
            branch = next(branches)
        except StopIteration:
            stack.pop()
            continue
        if not branch:
            continue
        uses, rest, chosen, times = branch
        wasted = waste + times * rest
        if wasted > most_waste:  # a better plan was found since
            continue
        after, longer = left - times * uses, [*plan, (chosen, times)]
        if after.any():
            stack.append((after, longer, wasted, _branches(after, most_waste - wasted)))
            continue
        best, most_waste = longer, (bins_in(longer) - 1) * capacity - total
        if bins_in(best) <= least:
            break
    return best
