"""An external-memory priority queue that keeps a bounded number of messages in memory.

Messages are pushed and popped in batches and buffered as sorted *runs*. When the buffer exceeds its capacity, the runs
are merged and spilled to a file, which is read back one block at a time (after Sanders, 2000).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem

_BLOCKS_PER_RUN = 64


class SpillingQueue:
    """A min-priority queue of records ordered by ``key``. The caller must clean up spill files in ``folder``."""

    def __init__(self, dtype: np.dtype, capacity: int, folder: str):
        self._dtype = dtype
        self._capacity = capacity
        self._folder = folder
        self._in_memory: list[np.ndarray] = []
        # For each spilled run, its head block and an iterator over the remaining blocks.
        self._spilled: list[tuple[np.ndarray, Iterator[np.ndarray]]] = []

    def push(self, messages: np.ndarray) -> None:
        """Add messages, in any order."""
        self._in_memory.append(_sort_by_key(messages))
        if sum(map(len, self._in_memory)) > self._capacity:
            blocks = self._spill(_sort_by_key(np.concatenate(self._in_memory)))
            self._in_memory = []
            self._spilled.append((next(blocks), blocks))

    def pop_through(self, max_key: bytes) -> Iterator[np.ndarray]:
        """Pop all messages with keys up to and including ``max_key``, in batches of bounded size."""
        runs, self._in_memory = self._in_memory, []
        for run in runs:
            popped, remaining = _split_at_key(run, max_key)
            yield popped
            self._in_memory += [remaining] if len(remaining) else []
        spilled, self._spilled = self._spilled, []
        for head, blocks in spilled:
            while head is not None:
                popped, remaining = _split_at_key(head, max_key)
                yield popped
                self._spilled += [(remaining, blocks)] if len(remaining) else []
                head = None if len(remaining) else next(blocks, None)

    def _spill(self, run: np.ndarray) -> Iterator[np.ndarray]:
        fs, spill_dir = FileSystem.from_uri(self._folder.replace("s3a://", "s3://"))
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        total_bytes = run.nbytes
        block_bytes = max(self._capacity // _BLOCKS_PER_RUN, 1) * self._dtype.itemsize
        with fs.open_output_stream(path) as file:
            file.write(run.tobytes())

        def read_block(offset: int) -> np.ndarray:
            with fs.open_input_file(path) as file:
                return np.frombuffer(
                    file.read_at(min(block_bytes, total_bytes - offset), offset),
                    self._dtype,
                )

        return map(read_block, range(0, total_bytes, block_bytes))


def _sort_by_key(messages: np.ndarray) -> np.ndarray:
    return messages[np.argsort(messages["key"], kind="stable")]


def _split_at_key(run: np.ndarray, key: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = np.searchsorted(run["key"], key, "right")
    return run[:end], run[end:]
