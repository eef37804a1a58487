"""Bin packing for a single pool, using local search over exchanges between underfull bins.

The objective is to maximize the sum of squared bin fills. Moving ``d`` tokens from a bin with fill
``b`` to one with fill ``a`` adds ``2 d (a + d - b)``, so an exchange is an improvement whenever the
receiver ends up fuller than the donor was. This concentrates free capacity in fewer bins until some
are empty. The objective is a bounded integer, so the search terminates.

A bin's best exchange is the one that fills it best, so no initial packing is required: the search
can start with one bin per item.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import combinations_with_replacement

import numpy as np

# Lengths of the items in a bin, or of the items moved together in an exchange.
Lengths = Sequence[int]


def improve_packing(bins: Sequence[Lengths], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins until convergence and return the non-empty bins.

    An exchange moves one item, swaps one for one, or swaps two for one in either direction.
    """
    search = _LocalSearch(bins, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


def assign_placements(
    lengths: np.ndarray, bins: Sequence[Lengths]
) -> tuple[np.ndarray, ...]:
    """Return each item's bin id, offset and bin fill. Equal lengths are assigned in input order."""
    item_counts = np.array([len(items) for items in bins])
    slot_lengths = np.array(
        [length for items in bins for length in sorted(items, reverse=True)]
    )
    ends = np.cumsum(slot_lengths)
    fills = np.diff(ends[np.cumsum(item_counts) - 1], prepend=0)
    bin_ids = np.repeat(np.arange(len(bins)), item_counts)
    offsets = ends - slot_lengths - (np.cumsum(fills) - fills)[bin_ids]
    item_to_slot = np.empty(len(lengths), np.int64)
    item_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return bin_ids[item_to_slot], offsets[item_to_slot], fills[bin_ids][item_to_slot]


class _LocalSearch:
    """Search state: the bins, and an index of the emptiest underfull donor per total length."""

    def __init__(self, bins: Sequence[Lengths], capacity: int):
        self.bins = [list(items) for items in bins]
        self._capacity = capacity
        self._fills = [sum(items) for items in bins]
        self._versions = [0] * len(bins)
        # Keyed by item count: a min-heap of offers per total length, and the sorted totals.
        self._offers: dict[int, dict[int, list[tuple]]] = {1: {}, 2: {}}
        self._totals: dict[int, list[int]] = {1: [], 2: []}
        for bin_id in range(len(bins)):
            self._announce(bin_id)

    def sweep(self) -> bool:
        """Apply each underfull bin's best exchanges, fullest first. Return whether any applied."""
        underfull = [
            i for i, fill in enumerate(self._fills) if 0 < fill < self._capacity
        ]
        has_improved = False
        for receiver in sorted(underfull, key=self._fills.__getitem__, reverse=True):
            while best := max(self._exchanges(receiver), default=None):
                _, donor, outgoing, incoming = best
                self._trade(receiver, outgoing, incoming)
                self._trade(donor, incoming, outgoing)
                has_improved = True
        return has_improved

    def _exchanges(self, receiver: int) -> Iterator[tuple[int, int, Lengths, Lengths]]:
        """Yield improving ``(gain, donor, outgoing, incoming)``, using the best donor per total."""
        fill = self._fills[receiver]
        if not 0 < fill < self._capacity:
            return
        for outgoing in [(), *_exchange_candidates(self.bins[receiver])]:
            total_out = sum(outgoing)
            for num_items in (1, 2) if len(outgoing) == 1 else (1,):
                totals = self._totals[num_items]
                start, end = (
                    bisect_right(totals, n)
                    for n in (total_out, total_out + self._capacity - fill)
                )
                for total_in in totals[start:end]:
                    if offer := self._emptiest(num_items, total_in, receiver):
                        donor_fill, donor, _, incoming = offer
                        if (
                            gain := (total_in - total_out)
                            * (fill + total_in - total_out - donor_fill)
                        ) > 0:
                            yield gain, donor, outgoing, incoming

    def _emptiest(self, num_items: int, total: int, receiver: int) -> tuple | None:
        """Return the offer from the emptiest bin other than ``receiver``, evicting stale offers."""
        heap = self._offers[num_items][total]
        receiver_offers = []
        while heap and (
            heap[0][2] != self._versions[heap[0][1]] or heap[0][1] == receiver
        ):
            offer = heappop(heap)
            if offer[2] == self._versions[offer[1]]:
                receiver_offers.append(offer)
        best = heap[0] if heap else None
        for offer in receiver_offers:
            heappush(heap, offer)
        if not heap:
            del self._offers[num_items][total]
            self._totals[num_items].remove(total)
        return best

    def _trade(self, bin_id: int, outgoing: Lengths, incoming: Lengths) -> None:
        for length in outgoing:
            self.bins[bin_id].remove(length)
        self.bins[bin_id] += incoming
        self._fills[bin_id] += sum(incoming) - sum(outgoing)
        self._versions[bin_id] += 1
        self._announce(bin_id)

    def _announce(self, bin_id: int) -> None:
        fill = self._fills[bin_id]
        for group in (
            _exchange_candidates(self.bins[bin_id]) if fill < self._capacity else ()
        ):
            offers = self._offers[len(group)]
            total = sum(group)
            if total not in offers:
                insort(self._totals[len(group)], total)
            heappush(
                offers.setdefault(total, []),
                (fill, bin_id, self._versions[bin_id], group),
            )


def _exchange_candidates(items: Lengths) -> list[Lengths]:
    """List the distinct groups of one or two items. Even a full bin has few distinct lengths."""
    lengths = sorted(set(items))
    pairs = combinations_with_replacement(lengths, 2)
    return [(length,) for length in lengths] + [
        (a, b) for a, b in pairs if a < b or items.count(a) > 1
    ]
