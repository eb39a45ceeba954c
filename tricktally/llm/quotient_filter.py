"""Lossless counting quotient filters (after Pandey et al., 2017).

The word ids of an n-gram are packed into 64-bit *limbs* and hashed with an invertible permutation. A filter stores the
key's leading bits, the *quotient*, implicitly as a position in a bit vector, and all other bits as the *remainder*.
No bits are discarded and the hash is invertible, so counts are exact and n-grams can be recovered.

Entries are sorted by key, so filters can be range-partitioned and merged without lookups.
Filters are built once and only used for transfer, so they reserve no empty slots for later insertions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tricktally.llm import arrays

# MurmurHash3 finaliser constants. They are odd, so multiplication is invertible modulo any power of two.
_HASH_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
# Entry count, shared prefix, quotient bits, remainder bits, limb count and bytes per counter.
_HEADER_FORMAT = "<QQBBBB"


@dataclass(frozen=True)
class Permutation:
    """An invertible hash from ``n`` word ids of ``id_bits`` bits each to keys with a pseudorandom first limb."""

    n: int
    id_bits: int

    @property
    def bits(self) -> int:
        """The bit width of a key's first limb. Ids that do not fit are stored unhashed in extra limbs."""
        return self._per_limb * self.id_bits

    def keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Hash word ids (one array per n-gram position) into keys (one row per limb)."""
        limbs = np.zeros((-(-self.n // self._per_limb), len(ids[0])), np.uint64)
        for pos, column in enumerate(ids):
            limbs[pos // self._per_limb] |= (
                column.astype(np.uint64) << pos % self._per_limb * self.id_bits
            )
        limbs[0] ^= self._of_further(limbs)
        for multiplier in _HASH_MULTIPLIERS:
            limbs[0] = self._folded(limbs[0] * np.uint64(multiplier) & self._mask)
        return limbs

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Recover the word ids from ``keys``, with one row per n-gram."""
        limbs = keys.copy()
        for multiplier in reversed(_HASH_MULTIPLIERS):
            limbs[0] = (
                self._folded(limbs[0]) * np.uint64(pow(multiplier, -1, 1 << 64))
                & self._mask
            )
        limbs[0] ^= self._of_further(limbs)
        shifted = [
            limbs[pos // self._per_limb] >> pos % self._per_limb * self.id_bits
            for pos in range(self.n)
        ]
        return (np.column_stack(shifted) & np.uint64((1 << self.id_bits) - 1)).astype(
            np.int64
        )

    @property
    def _per_limb(self) -> int:
        return min(self.n, 64 // self.id_bits)

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.bits) - 1)

    def _folded(self, limb: np.ndarray) -> np.ndarray:
        """XOR the upper half of the limb into the lower half. This operation is its own inverse."""
        return limb ^ limb >> (self.bits + 1) // 2

    def _of_further(self, limbs: np.ndarray) -> np.ndarray:
        digest = np.zeros(1, np.uint64)
        for limb in limbs[1:]:
            digest = arrays.splitmix64(digest ^ limb)
        return digest & self._mask


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order (one row per limb) and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyCounts:
        """Count the occurrences of each key. The input need not be sorted."""
        sorted_keys = (
            np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
        )
        starts = _run_starts(sorted_keys)
        return cls(sorted_keys[:, starts], np.diff(starts, append=sorted_keys.shape[1]))

    @classmethod
    def merged(cls, parts: Sequence[KeyCounts]) -> KeyCounts:
        """Sum counts by key. NumPy's stable sort detects that the parts are sorted runs and only merges them."""
        keys, counts = (np.concatenate(columns, axis=-1) for columns in zip(*parts))
        order = np.lexsort(keys[::-1])
        starts = _run_starts(keys := keys[:, order])
        return cls(keys[:, starts], np.add.reduceat(counts[order], starts))


def to_filters(
    entries: KeyCounts, limb_bits: int, prefix_bits: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each distinct key prefix with its serialised filter. ``limb_bits`` is the width of a key's first limb."""
    prefixes = entries.keys[0] >> 1 >> limb_bits - prefix_bits - 1
    starts = _run_starts(prefixes[None]).tolist()
    for start, end in zip(starts, [*starts[1:], len(prefixes)]):
        prefix = int(prefixes[start])
        yield prefix, _encode(
            entries.keys[:, start:end],
            entries.counts[start:end],
            prefix,
            limb_bits - prefix_bits,
        )


def _encode(
    keys: np.ndarray, counts: np.ndarray, prefix: int, suffix_bits: int
) -> bytes:
    """Serialise the entries that share a prefix as one filter.

    ``occupied`` marks the quotients that have a run of remainders, and ``run_ends`` marks the last entry of each run.
    Most n-grams occur once, so only ``repeated`` entries store a counter, sized to fit the largest count.
    """
    quotient_bits = min(len(counts).bit_length(), suffix_bits)
    remainder_bits = suffix_bits - quotient_bits
    quotients = (keys[0] >> remainder_bits).astype(np.int64) & (1 << quotient_bits) - 1
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    repeated = counts > 1
    counter_bytes = _bytes_for(int(counts.max()).bit_length())
    parts = [
        struct.pack(
            _HEADER_FORMAT,
            len(counts),
            prefix,
            quotient_bits,
            remainder_bits,
            len(keys),
            counter_bytes,
        ),
        np.packbits(np.concatenate([occupied, run_ends, repeated])).tobytes(),
        _pack_integers(
            keys[0] & np.uint64((1 << remainder_bits) - 1), _bytes_for(remainder_bits)
        ),
        _pack_integers(counts[repeated], counter_bytes),
        _pack_integers(keys[1:].ravel(), 8),
    ]
    return b"".join(parts)


def from_filter(encoded: bytes) -> KeyCounts:
    """Deserialise all entries of a filter. The k-th run belongs to the k-th occupied quotient."""
    size, prefix, quotient_bits, remainder_bits, n_limbs, counter_bytes = (
        struct.unpack_from(_HEADER_FORMAT, encoded)
    )
    data = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    n_flags = (1 << quotient_bits) + 2 * size
    flags = np.unpackbits(data, count=n_flags).view(bool)
    occupied = flags[: -2 * size]
    run_ends = flags[-2 * size : -size]
    repeated = flags[-size:]
    remainders, data = _unpack_integers(
        data[_bytes_for(n_flags) :], size, _bytes_for(remainder_bits)
    )
    counters, data = _unpack_integers(data, np.count_nonzero(repeated), counter_bytes)
    extra_limbs, _ = _unpack_integers(data, (n_limbs - 1) * size, 8)

    quotients = np.flatnonzero(occupied).astype(np.uint64)[
        np.cumsum(run_ends) - run_ends
    ]
    first_limb = (
        quotients | np.uint64(prefix << quotient_bits)
    ) << remainder_bits | remainders
    counts = np.ones(size, np.int64)
    counts[repeated] = counters
    return KeyCounts(
        np.vstack([first_limb, extra_limbs.reshape(n_limbs - 1, size)]), counts
    )


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: keys.shape[1]]
    )


def _bytes_for(bits: int) -> int:
    return (bits + 7) // 8


def _pack_integers(values: np.ndarray, byte_width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].tobytes()


def _unpack_integers(
    data: np.ndarray, count: int, byte_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Read ``count`` integers from the start of ``data`` and return them with the remaining bytes."""
    padded = np.zeros((count, 8), np.uint8)
    padded[:, :byte_width] = data[: count * byte_width].reshape(count, byte_width)
    return padded.view("<u8").ravel(), data[count * byte_width :]
