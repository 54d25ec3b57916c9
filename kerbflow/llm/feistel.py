"""Format-preserving encryption of integers and strings using keyed permutations."""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Callable

_ROUNDS = 10
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


class FeistelCipher:
    """A family of permutations derived from a secret key, one per ``tweak`` and domain.

    Each is a balanced Feistel network over the smallest square that covers the domain, with keyed
    SHAKE-256 as its round function (Black and Rogaway 2002). This is not NIST's certified FF1.
    """

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key is empty")
        self._key = hashlib.sha256(key).digest()

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Encrypt ``value`` to an integer below ``domain_size`` that satisfies ``is_valid``.

        The input must itself be valid and in range. Uses cycle walking: the network is reapplied
        until the output is too.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            self._key + f"{len(tweak)}:{tweak}:{domain_size:x}:".encode()
        )
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                round_hash = keyed_hash.copy()
                round_hash.update(bytes([round_index]) + right.to_bytes(n_bytes))
                left, right = (
                    right,
                    (left + int.from_bytes(round_hash.digest(n_bytes + 8))) % modulus,
                )
            value = left * modulus + right
            if value < domain_size and is_valid(value):
                return value

    def characters(
        self, text: str, tweak: str, is_valid: Callable[[str], bool] = lambda _: True
    ) -> str:
        """Encrypt ``text``, preserving the character class (0-9, a-z or A-Z) at each position.

        The permutation is over strings that satisfy ``is_valid``. Characters outside these classes
        are left unchanged and do not affect the result.
        """
        slots = [
            (i, charset)
            for i, char in enumerate(text)
            for charset in _ALPHABETS
            if char in charset
        ]
        value, domain_size = 0, 1
        for position, alphabet in slots:
            value = value * len(alphabet) + alphabet.index(text[position])
            domain_size *= len(alphabet)

        def decode(number: int) -> str:
            chars = list(text)
            for position, alphabet in reversed(slots):
                number, digit = divmod(number, len(alphabet))
                chars[position] = alphabet[digit]
            return "".join(chars)

        return decode(
            self.number(
                value, domain_size, tweak, lambda number: is_valid(decode(number))
            )
        )
