"""Pairing a few wanted things with the best of many offered ones."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction


def best_pairs(wanted: int, likeness: Iterable[tuple[int, int, Fraction]]) -> list[int | None]:
    """For each of ``wanted`` things, from 0, the offered thing that it gets, or None.

    ``likeness`` holds (wanted, offered, value) for each possible pair. Each thing is in one
    pair at most and the values add up to the most. Among equal sums, the first wanted thing
    gets the least offered one, then the second, and so on. The work grows with the number of
    offered things and with two to the power of ``wanted``.
    """
    offers: dict[int, list[tuple[int, Fraction]]] = {}
    for want, offer, value in likeness:
        offers.setdefault(offer, []).append((want, value))
    none = float("-inf")
    # for each set of wanted things already paired: the best sum, and minus each one's partner
    best = {0: (Fraction(0), (none,) * wanted)}
    for offer in sorted(offers):
        for taken, (total, partners) in list(best.items()):
            for want, value in offers[offer]:
                if not taken >> want & 1:
                    found = (total + value, (*partners[:want], -offer, *partners[want + 1 :]))
                    both = taken | 1 << want
                    best[both] = max(best.get(both, found), found)
    _, partners = max(best.values())
    return [None if p == none else -p for p in partners]
