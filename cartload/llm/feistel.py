"""A keyed permutation of the integers in [0, bound), for an arbitrary bound.

Uses a Feistel network over two moduli whose product just covers the bound, with cycle walking for
out-of-range results (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). This is not
a certified cipher, and no permutation protects a small domain against brute-force enumeration.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace

_ROUNDS = 10
_MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class KeyedPermutation:
    key: bytes = field(repr=False)
    backwards: bool = False

    def __post_init__(self):
        if len(self.key) < _MIN_KEY_BYTES:
            raise ValueError(f"The key must have at least {_MIN_KEY_BYTES} bytes")

    def inverse(self) -> "KeyedPermutation":
        return replace(self, backwards=not self.backwards)

    def __call__(
        self,
        number: int,
        bound: int,
        domain: str,
        is_valid: Callable[[int], bool] | None = None,
    ) -> int:
        """Permute a valid number within the valid set. Each ``domain`` has its own permutation."""
        high_modulus = math.isqrt(bound - 1) + 1
        low_modulus = -(-bound // high_modulus)
        context = b"%d:%b:%x:%b:" % (len(self.key), self.key, bound, domain.encode())
        while True:
            number = self._network(number, (high_modulus, low_modulus), context)
            if number < bound and (is_valid is None or is_valid(number)):
                return number

    def _network(self, number: int, moduli: tuple[int, int], context: bytes) -> int:
        halves = list(divmod(number, moduli[1]))
        direction = -1 if self.backwards else 1
        # A digest 16 bytes wider than the modulus makes modulo bias negligible.
        digest_size = moduli[0].bit_length() // 8 + 17
        for round_idx in range(_ROUNDS)[::direction]:
            side = round_idx % 2
            digest = hashlib.shake_256(
                b"%b%d:%x" % (context, round_idx, halves[1 - side])
            ).digest(digest_size)
            halves[side] = (halves[side] + direction * int.from_bytes(digest)) % moduli[
                side
            ]
        return halves[0] * moduli[1] + halves[1]
