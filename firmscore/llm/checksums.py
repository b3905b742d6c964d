"""Validate the checksums embedded in credentials, according to their public formats."""

from __future__ import annotations

import hashlib
import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(character for character in _BASE62 if character not in "0IOl")

# The alphabet and the generator polynomial of Bech32 (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether `prefix_payload` ends in the payload's CRC-32, as six base-62 digits."""
    body = token.rpartition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def has_luhn_digit(number: str) -> bool:
    """Return whether the digits pass the Luhn check, ignoring separators."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_base58_checksum(key: str) -> bool:
    """Return whether the key has a valid Base58Check checksum (first 4 bytes of double SHA-256)."""
    number = _decode_base_n(key, _BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_checksum(key: str) -> bool:
    """Return whether the key has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    values = [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix)]
    remainder = 1
    for value in values + [_BECH32.index(character) for character in data]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
