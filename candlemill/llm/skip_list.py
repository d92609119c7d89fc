"""An array-backed indexable skip list over the units of a text.

Each link stores its width in units and in code points. A search starts at the top level, follows
links as long as they do not overshoot the target rank, and then descends one level. The sum of
the traversed widths is the rank's offset in the text (Pugh, "A Skip List Cookbook", 1990).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Average number of nodes that a link spans in the level below.
_SPAN = 8


class Level(NamedTuple):
    """One skip list level: each node's forward link widths and its index in the level below."""

    units: np.ndarray
    code_points: np.ndarray
    below: np.ndarray


@dataclass(frozen=True)
class SkipList:
    """A skip list with levels stored bottom-up, each running from the first unit to a sentinel.

    The sentinel's link extends one unit past the end of the text, so no search follows it.
    """

    lanes: list[Level]

    @classmethod
    def of(cls, unit_lengths: np.ndarray) -> "SkipList":
        """Build a skip list from unit lengths in code points. Randomness affects only its shape."""
        rng = np.random.default_rng(0)
        n_nodes = len(unit_lengths) + 1
        levels = [
            Level(
                np.ones(n_nodes, np.int64),
                np.append(unit_lengths, 0),
                np.arange(n_nodes),
            )
        ]
        while n_nodes > _SPAN:
            promoted = rng.integers(_SPAN, size=n_nodes, dtype=np.uint8) == 0
            promoted[[0, -1]] = True
            nodes, top = np.flatnonzero(promoted), levels[-1]
            widths = (
                np.add.reduceat(values, nodes)
                for values in (top.units, top.code_points)
            )
            levels.append(Level(*widths, nodes))
            n_nodes = len(nodes)
        return cls(levels)

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each unit rank. The search is vectorized over `ranks`."""
        node, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active):
                active = active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
                units[active] += level.units[node[active]]
                code_points[active] += level.code_points[node[active]]
                node[active] += 1
            node = level.below[node]
        return code_points
