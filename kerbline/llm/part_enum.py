"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and a small Hamming distance. For each size band, the feature space
is partitioned into groups, and each group into parts. A signature is the projection of a set onto a
subset of one group's parts, and all subsets of a given size are enumerated. There are enough groups
that a few differing features cannot change every signature, so similar sets share at least one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import TypeVar

import numpy as np

from kerbline.llm.arrays import GOLDEN_GAMMA, mix64

Count = TypeVar("Count")


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of `percent`.

    Each group has `parts` parts, of which a signature omits `left_out`. The scheme uses `surplus`
    times the number of groups required for exactness, so a set can skip its most frequent
    signatures.
    """

    percent: int = 75
    parts: int = 3
    left_out: int = 1
    surplus: float = 1.5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 <= self.left_out < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(f"{self} guarantees nothing")

    def allows(self, distance: Count, total_size: Count):
        """Check if two sets at this Hamming distance meet the threshold. Also accepts columns."""
        return distance * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the size bands that a set is assigned to.

        Band b ends at size 2^b. A pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        return range(
            (min_match_size - 1).bit_length(), (size - 1).bit_length() + bool(size)
        )

    def signatures(
        self, features: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures by group and subset for sorted 64-bit hashes, and an is-empty mask."""
        min_groups = (self._max_differences(1 << band, band) + 1) / (self.left_out + 1)
        total_parts = math.ceil(self.surplus * min_groups) * self.parts
        part_sums = np.zeros(total_parts, np.uint64)
        np.add.at(
            part_sums, ((features >> 32) * total_parts >> 32).view(np.int64), features
        )
        projections = part_sums.reshape(-1, self.parts) @ self._subsets
        salts = np.arange(band << 40, (band << 40) + projections.size, dtype=np.uint64)
        return (
            mix64(projections + (salts * GOLDEN_GAMMA).reshape(projections.shape)),
            projections == 0,
        )

    def spare(self, is_empty: np.ndarray, size: int, band: int) -> int:
        """Return the count-filter threshold for a set.

        A set that shares at most this many non-empty signatures has no match in the band.
        """
        non_empty_counts = self._subsets.shape[1] - is_empty.sum(axis=1)
        cumulative_costs = np.concatenate([[0], self._cost_of_next.cumsum()])
        return (
            cumulative_costs[non_empty_counts].sum()
            - self._max_differences(size, band)
            - 1
        )

    def needed(self, rarest_first: np.ndarray, size: int, band: int) -> np.ndarray:
        """Return the prefix of a set's signatures, as flat indices, that any match must overlap.

        If all sets use the same ordering, the first signature that two similar sets share is in
        both prefixes: the cost of changing all earlier ones is at most their Hamming distance.
        """
        num_subsets = self._subsets.shape[1]
        ranks = np.empty(len(rarest_first), np.int64)
        ranks[rarest_first] = np.arange(len(rarest_first))
        costs = np.empty(len(rarest_first), np.int64)
        costs[np.sort(ranks.reshape(-1, num_subsets), axis=1)] = self._cost_of_next
        return rarest_first[
            np.cumsum(costs) - costs <= self._max_differences(size, band)
        ]

    def _max_differences(self, size: int, band: int) -> int:
        max_match_size = size * 100 // self.percent if size <= 1 << band else 1 << band
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Incidence matrix of parts (rows) and subsets (columns)."""
        subsets = list(combinations(range(self.parts), self.parts - self.left_out))
        return np.array(
            [[part in subset for subset in subsets] for part in range(self.parts)], "u8"
        )

    @cached_property
    def _cost_of_next(self) -> np.ndarray:
        """Marginal number of differences needed to change each successive signature of a group."""
        subset_size = self.parts - self.left_out
        unchanged = np.array(
            [
                math.comb(self.parts - changed, subset_size)
                for changed in range(self.left_out + 2)
            ]
        )
        return np.diff(
            np.searchsorted(unchanged[0] - unchanged, np.arange(unchanged[0] + 1))
        )
