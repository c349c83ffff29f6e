"""Plain counterparts of distributed algorithms, for comparison."""

from __future__ import annotations

from collections.abc import Iterable


def components(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node reachable from each."""
    label = {n: n for n in nodes}

    def root(n: int) -> int:
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    return {n: root(n) for n in label}
