"""Metapaths: typed path patterns, held on the driver as query parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Metapath:
    """An alternating pattern ``[kind0, rel0, kind1, ..., kindK]`` of K hops."""

    kinds: tuple[str, ...]
    rels: tuple[str, ...]

    @classmethod
    def parse(cls, elements: Sequence[str]) -> Metapath:
        """Split an element list into kinds and types; reject malformed shapes with ``ValueError``."""
        items = list(elements)
        if len(items) < 3 or len(items) % 2 == 0:
            raise ValueError(
                f"a metapath needs an odd number of at least 3 elements, got {len(items)}: {items!r}"
            )
        if any(item is None or item == "" for item in items):
            raise ValueError(f"a metapath element is empty: {items!r}")
        return cls(tuple(items[0::2]), tuple(items[1::2]))

    @property
    def hops(self) -> int:
        return len(self.rels)

    @property
    def elements(self) -> tuple[str, ...]:
        out: list[str] = []
        for i, rel in enumerate(self.rels):
            out += [self.kinds[i], rel]
        return tuple(out + [self.kinds[-1]])

    def renamed(self, names: Mapping[str, str]) -> Metapath:
        """The same pattern with edge types translated, e.g. from short to long names."""
        return Metapath(self.kinds, tuple(names.get(r, r) for r in self.rels))

    def reversed(self) -> Metapath:
        return Metapath(self.kinds[::-1], self.rels[::-1])

    def part(self, start: int, stop: int) -> Metapath:
        """The hops from ``start`` up to, not including, ``stop``; a single kind if there are none."""
        return Metapath(self.kinds[start : stop + 1], self.rels[start:stop])

    def recurring_hops(self) -> dict[int, int]:
        """For each hop whose type recurs later, the index of the last later hop of that type."""
        last: dict[int, int] = {}
        for i, rel in enumerate(self.rels):
            later = [j for j in range(i + 1, self.hops) if self.rels[j] == rel]
            if later:
                last[i] = later[-1]
        return last
