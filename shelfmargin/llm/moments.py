"""Single-pass mean and covariance of vectors, using partial aggregates that can be merged in any order.

Vectors are centred before multiplication to avoid catastrophic cancellation when the mean is large. Each batch is
centred on its own mean, and two aggregates are shifted to their combined mean when merged. See Chan, Golub and LeVeque,
"Algorithms for computing the sample variance", 1983.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Moments:
    """The ``sums`` and summed outer ``products`` of the deviations of ``count`` vectors from ``centre``.

    The centre is the mean rounded to double precision, and the sums retain the rounding residual.
    """

    count: int
    centre: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        centre = matrix.sum(axis=0) / max(len(matrix), 1)
        centred = matrix - centre
        return cls(len(matrix), centre, centred.sum(axis=0), centred.T @ centred)

    @classmethod
    def from_flat(cls, flat: np.ndarray, width: int) -> Self:
        rows = flat[1:].reshape(width + 2, width)
        return cls(int(flat[0]), rows[0], rows[1], rows[2:])

    def flat(self) -> np.ndarray:
        return np.concatenate(
            ([self.count], self.centre, self.sums, self.products.ravel())
        )

    @property
    def mean(self) -> np.ndarray:
        return self.centre + self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance (divisor n), or zeros for empty input."""
        count = max(self.count, 1)
        return (
            (self.products + self.products.T) / 2
            - np.outer(self.sums, self.sums) / count
        ) / count

    def __add__(self, other: Self) -> Self:
        count = self.count + other.count
        centre = self.mean + other.count / max(count, 1) * (other.mean - self.mean)
        return type(self)(
            count, centre, *map(np.add, self._about(centre), other._about(centre))
        )

    def _about(self, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = self.centre - centre
        sums = self.sums + self.count * shift
        return sums, self.products + np.outer(shift, sums) + np.outer(self.sums, shift)
