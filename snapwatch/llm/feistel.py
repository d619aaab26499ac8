"""A keyed pseudo-random permutation of an integer range that needs no lookup table or sort."""

from dataclasses import dataclass

import numpy as np

from snapwatch.llm.words import hash_columns

_N_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A bijection of `range(size)` onto itself, determined by `key`.

    A Feistel network permutes the smallest domain with an even bit width that covers `size`.
    Out-of-range outputs are re-encrypted until they are in range. This cycle-walking takes fewer
    than four iterations on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
    """

    size: int
    key: int = 0

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, range(_N_ROUNDS))

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, range(_N_ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        """Apply the Feistel rounds, then swap the halves so that reversing `rounds` inverts it."""
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            subkey = (
                np.full_like(right, part) for part in (self.key % 2**64, round_index)
            )
            left, right = right, left ^ (hash_columns(*subkey, right) & mask)
        return right << half_bits | left
