"""An indexable skip list that maps the rank of a text unit to its starting code point offset.

See Pugh, "A Skip List Cookbook" (1990). The bottom level (lane) has one node per text unit, and each higher level keeps
a random quarter of the level below. Every link stores the number of units and code points it spans.
"""

from dataclasses import dataclass

import numpy as np

PROMOTION_PROBABILITY = 0.25

# Every level ends in a tail sentinel whose link is too wide for any search to follow.
_TAIL_UNITS = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Lane:
    """One level of the skip list.

    The link from node ``i`` to node ``i + 1`` spans ``units[i]`` units and ``points[i]`` code points. ``down[i]`` is
    the index of the same node in the level below, if there is one.
    """

    units: np.ndarray
    points: np.ndarray
    down: np.ndarray | None = None

    def express(self, rng: np.random.Generator) -> "Lane":
        """Build the next level up by promoting random nodes. The head and tail are always promoted."""
        is_promoted = rng.random(len(self.units), np.float32) < PROMOTION_PROBABILITY
        is_promoted[[0, -1]] = True
        down = np.flatnonzero(is_promoted)
        return Lane(
            np.add.reduceat(self.units, down), np.add.reduceat(self.points, down), down
        )


@dataclass(frozen=True)
class SkipList:
    """A skip list stored as levels, bottom first. Random node heights affect only search cost, not results."""

    lanes: list[Lane]

    @classmethod
    def of(
        cls, widths: np.ndarray, seed: int = 0, units: np.ndarray | int = 1
    ) -> "SkipList":
        """Build a skip list of consecutive nodes, each spanning ``widths`` code points and ``units`` units."""
        units = np.append(np.full(len(widths), units, np.int32), np.int32(_TAIL_UNITS))
        lanes = [Lane(units, np.append(widths, 0))]
        rng = np.random.default_rng(seed)
        while len(lanes[-1].units) > 2:
            lanes.append(lanes[-1].express(rng))
        return cls(lanes)

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, for ranks from 0 to the number of units."""
        return self.descend(ranks)[2]

    def descend(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last node starting at or before each rank, along with its unit and code point offsets.

        The search is vectorized across ranks. At each level it follows links until the next one would overshoot.
        """
        nodes, unit_offsets, point_offsets = np.zeros((3, len(ranks)), np.int64)
        for lane in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    unit_offsets[active] + lane.units[nodes[active]] <= ranks[active]
                ]
            ):
                unit_offsets[active] += lane.units[nodes[active]]
                point_offsets[active] += lane.points[nodes[active]]
                nodes[active] += 1
            if lane.down is not None:
                nodes = lane.down[nodes]
        return nodes, unit_offsets, point_offsets
