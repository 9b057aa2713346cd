"""Checks of the balance rule of a draw."""

from __future__ import annotations

from collections import Counter


def balanced(drawn_types: list, available_types: list) -> bool:
    """Per-type counts differ by at most one, except types whose candidates are all drawn.

    A type that is not exhausted must have been drawn at least as often as any other type minus
    one, and every type drawn more often than an open type can exceed it by one at most.
    """
    drawn, avail = Counter(drawn_types), Counter(available_types)
    open_types = [t for t in avail if drawn.get(t, 0) < avail[t]]
    if not open_types:
        return True
    low = min(drawn.get(t, 0) for t in open_types)
    return all(c <= low + 1 for c in drawn.values())
