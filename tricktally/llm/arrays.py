"""NumPy views of Arrow text columns, for vectorized rather than row-by-row processing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
# Lookup table for whitespace tokenization: True for byte values that are part of a word.
IS_NON_WHITESPACE = np.array([byte not in WHITESPACE for byte in range(256)])

_HASH_BASE = 0x9E3779B97F4A7C15


def filled(texts: pa.Array) -> pa.LargeStringArray:
    """Cast to ``large_string`` and replace nulls with empty strings."""
    return texts.cast(pa.large_string()).fill_null("")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from data and offset buffers; the inverse of ``to_utf8_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists with the lengths in ``counts``."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def iter_indices_by_position(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the first element of each run, then those of the second elements, and so on."""
    offsets = run_offsets(counts)
    indices, ends = offsets[:-1], offsets[1:]
    while (in_bounds := indices < ends).any():
        indices = indices[in_bounds]
        ends = ends[in_bounds]
        yield indices
        indices = indices + 1


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, word ends and the word count per text. A word is a run of True in ``word_mask`` within a text."""
    continues_word = np.concatenate([[False], word_mask[1:] & word_mask[:-1], [False]])[
        : len(word_mask) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    powers, inverse_powers = (
        np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    powers[1:] *= values + np.uint64(1)
    prefix_sums = np.cumsum(powers, out=powers)
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, mapping distinct unsigned 64-bit integers to pseudorandom values."""
    mixed = numbers + np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def distinct_per_run(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the upper 32 bits of each run's 64-bit hashes. Return the values and the count per run."""
    keys = np.sort(run_ids(counts).astype(np.uint64) << 32 | hashes >> 32)
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return keys.astype(np.uint32), np.bincount(
        (keys >> 32).astype(np.int64), minlength=len(counts)
    )


def label_connected_components(size: int, pairs: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the lowest index in its component. ``pairs`` is a 2 x N array of edges."""
    labels = np.arange(size)
    while ((endpoint_labels := labels[pairs])[0] != endpoint_labels[1]).any():
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
