"""Merging of many sorted sequences with a loser tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any


def merge(runs: Iterable[Iterable[Any]]) -> Iterator[Any]:
    """Items of sorted ``runs`` in order; equal items come in the order of the runs.

    Each inner node of the tree holds the run that lost there, and the winner
    rises.  The next item of a run meets only the losers on its way up, one
    comparison per level.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    if None in heads:
        sources = [source for source, head in zip(sources, heads) if head is not None]
        heads = [head for head in heads if head is not None]
    size = len(sources)
    if not size:
        return

    def before(one: int, two: int) -> bool:
        if heads[one] is None or heads[two] is None:
            return heads[one] is not None
        return heads[one] < heads[two] or (one < two and not heads[two] < heads[one])

    # Node i has children 2i and 2i + 1; leaf size + k is run k.
    losers, winners = [0] * size, list(range(-size, size))
    winners[size:] = range(size)
    for node in range(size - 1, 0, -1):
        one, two = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, two) if before(one, two) else (two, one)
    top = winners[1] if size > 1 else 0
    while heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        node = (size + top) // 2
        while node:
            if before(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2
