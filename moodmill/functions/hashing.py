"""Feature hashing for terms.

Stored models are indexed by MurmurHash3 (x86, 32-bit) with seed 0. Spark's ``hash`` and
``HashingTF`` hard-code seed 42, so neither is compatible with them.
"""

from __future__ import annotations

from functools import lru_cache

from moodmill.domain import WORD_CACHE_SIZE

_UINT32_MASK = 0xFFFFFFFF


@lru_cache(maxsize=WORD_CACHE_SIZE)
def term_hash(term: str) -> int:
    """Return the absolute value of the term's signed hash. Its low bits are the feature index."""
    data = term.encode()
    state = 0
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            _rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    state ^= state >> 16
    return min(state, _UINT32_MASK + 1 - state)


def _rotate_left(value: int, bits: int) -> int:
    value &= _UINT32_MASK
    return (value << bits | value >> (32 - bits)) & _UINT32_MASK
