"""Keyed permutations of integer ranges of any size, built on a Feistel network."""

import hashlib
import math

_ROUNDS = 10


class Permutation:
    """A keyed pseudorandom permutation of ``range(size)``. Each ``tweak`` gives an independent one for the same key.

    A value is split into two digits in base ``ceil(sqrt(size))``, and each round adds a keyed hash of one digit
    to the other. Out-of-range results are re-encrypted until they are in range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._base = math.isqrt(size - 1) + 1
        self._width = self._base.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{size:x}:{len(tweak)}:{tweak}".encode()
        )

    def _round(self, round_idx: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_idx]) + half.to_bytes(self._width))
        return int.from_bytes(hasher.digest(self._width + 16))

    def encipher(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_idx in range(_ROUNDS):
                left, right = right, (left + self._round(round_idx, right)) % self._base
            if (value := left * self._base + right) < self._size:
                return value

    def decipher(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - self._round(round_idx, left)) % self._base, left
            if (value := left * self._base + right) < self._size:
                return value

    def neighbour(self, value: int, step: int) -> int:
        """Return the value ``step`` positions after ``value`` in the permuted order, wrapping around.

        Unlike ``encipher``, a step of 1 never maps a value to itself (for ``size > 1``).
        """
        return self.decipher((self.encipher(value) + step) % self._size)
