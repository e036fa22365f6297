"""Keyed permutations over arbitrary integer ranges (Black and Rogaway 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Choice = TypeVar("Choice")

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving cipher: encrypts within a domain, or decrypts if ``direction`` is -1."""

    key: bytes = field(repr=False)
    direction: int = 1

    @classmethod
    def from_secret(cls, secret: str, direction: int = 1) -> FeistelCipher:
        """Create a cipher with a key derived from a non-empty secret of any length."""
        if not secret:
            raise ValueError("the secret must not be empty")
        return cls(
            hashlib.blake2b(secret.encode(), person=b"pseudonyms").digest(), direction
        )

    def _network(self, value: int, size: int, tweak: str, sign: int) -> int:
        """Apply a Feistel network, cycle walking until the result is below ``size``.

        The network's domain is ``size`` rounded up to a perfect square.
        """
        modulus = math.isqrt(size - 1) + 1
        halves = list(divmod(value, modulus))
        while True:
            for round_idx in range(ROUNDS)[::sign]:
                message = (
                    f"{tweak}|{size}|{round_idx}|{halves[1 - round_idx % 2]}".encode()
                )
                mask = int.from_bytes(hashlib.blake2b(message, key=self.key).digest())
                halves[round_idx % 2] = (halves[round_idx % 2] + sign * mask) % modulus
            if (value := halves[0] * modulus + halves[1]) < size:
                return value

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Return the next number satisfying ``is_valid`` in a keyed cycle over ``range(size)``.

        A single cycle over the whole domain avoids fixed points, even in small domains.
        Each ``tweak`` selects a different cycle.
        """
        position = self._network(value, size, tweak, 1)
        while True:
            position = (position + self.direction) % size
            if is_valid(candidate := self._network(position, size, tweak, -1)):
                return candidate

    def choices(
        self, values: Sequence[Choice], domains: Sequence[Sequence[Choice]], tweak: str
    ) -> list[Choice]:
        """Permute ``values`` as one mixed-radix number, keeping each within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, digit = divmod(encoded, len(domain))
            permuted.append(domain[digit])
        return permuted[::-1]
