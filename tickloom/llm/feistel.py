"""Format-preserving encryption over arbitrary integer ranges (Black and Rogaway, 2002)."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

_N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel cipher that encrypts with ``key``, or decrypts if ``inverse`` is set."""

    key: bytes
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Feistel(key=..., inverse={self.inverse})"

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` in ``range(domain_size)``. Each ``tweak`` gives its own permutation.

        The network operates on a domain rounded up to a perfect square and uses cycle walking:
        it is reapplied until the result falls within range.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        subkey = hmac.digest(self.key, f"{tweak}/{domain_size}".encode(), "sha256")
        n_bytes = modulus.bit_length() // 8 + 9
        sign = -1 if self.inverse else 1
        while True:
            halves = list(divmod(value, modulus))
            for round_index in range(_N_ROUNDS)[::sign]:
                target = round_index % 2
                message = (
                    subkey
                    + bytes([round_index])
                    + halves[1 - target].to_bytes(n_bytes, "big")
                )
                round_output = int.from_bytes(
                    hashlib.shake_256(message).digest(n_bytes), "big"
                )
                halves[target] = (halves[target] + sign * round_output) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size:
                return value

    def permute_fields(
        self, fields: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute fields as one mixed-radix integer, keeping each within its own domain."""
        value = 0
        for field, domain in zip(fields, domains, strict=True):
            value = value * len(domain) + domain.index(field)
        value = self.permute(value, math.prod(map(len, domains)), tweak)
        permuted_fields = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            permuted_fields.append(domain[index])
        return permuted_fields[::-1]
