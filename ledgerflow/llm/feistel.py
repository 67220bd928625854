"""Format-preserving keyed permutations using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt, prod

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Maps each value to its successor in a keyed ordering of the domain, avoiding fixed points.

    A ``step`` of -1 gives the inverse permutation. Different tweaks give independent orderings.
    """

    key: bytes
    step: int = 1

    def number(self, tweak: str, value: int, size: int) -> int:
        """Permute an integer within the range ``[0, size)``."""
        subkey = hmac.digest(self.key, f"{tweak}/{size}".encode(), "sha256")
        rank = _cycle_walk(subkey, value, size, direction=1)
        return _cycle_walk(subkey, (rank + self.step) % size, size, direction=-1)

    def symbols(
        self,
        tweak: str,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Map a valid symbol sequence to another, using one alphabet per position."""
        value, size = 0, prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = value = self.number(tweak, value, size)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, symbol_index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[symbol_index])
            if is_valid(permuted):
                return permuted


def _cycle_walk(subkey: bytes, value: int, size: int, direction: int) -> int:
    """Apply the Feistel network, or its inverse, until the result falls in ``[0, size)``.

    The network's domain is ``size`` rounded up to a perfect square.
    """
    modulus = isqrt(size - 1) + 1
    digest_bytes = modulus.bit_length() // 8 + 9
    while True:
        halves = list(divmod(value, modulus))
        for round_index in range(_ROUNDS)[::direction]:
            target = round_index % 2
            round_input = halves[1 - round_index % 2]
            digest = hashlib.shake_256(
                b"%b%d/%d" % (subkey, round_index, round_input)
            ).digest(digest_bytes)
            halves[target] = (
                halves[target] + direction * int.from_bytes(digest)
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value
