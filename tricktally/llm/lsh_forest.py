"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, 2005).

Each tree represents a text as a *path*: seven 9-bit MinHash digits packed into one integer, most significant first.
The sorted paths therefore form the tree's prefix trie, a node is a range of paths, and a smaller XOR of two paths
means a longer common prefix. Texts with Jaccard similarity s share a given digit with probability s.

The search for a text starts at its leaves. Each *step* shortens the required prefix in one tree, in round-robin order,
and the search takes as many steps as that text needs to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tricktally.llm import arrays

DEPTH, DIGIT_BITS = 7, 9

_SHIFTS = DIGIT_BITS * np.arange(DEPTH)[::-1]
_TOP_BITS = int((1 << (DIGIT_BITS - 1) << _SHIFTS).sum())
_OTHER_BITS = (1 << DEPTH * DIGIT_BITS) - 1 - _TOP_BITS
# Fraction of the false negative budget reserved for pruning candidates by signature alone.
_PRUNING_ERROR_SHARE = 0.01


@dataclass(frozen=True)
class Forest:
    """An LSH forest configured with a similarity threshold and a target recall.

    Texts are lower-cased and split into words on ASCII whitespace. A text with fewer than ``shingle_words`` words has
    a single shingle of all its words, so texts with no words match each other. ``target_recall`` is the minimum
    probability of finding a pair exactly at the ``threshold``; the miss rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the target recall in (0, 1)"
            )
        if self._expected_misses(depth=1) > self._allowed_misses:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at this threshold"
            )

    def shingles(self, texts: pa.Array) -> Iterator[set[tuple[bytes, ...]]]:
        """Yield the exact shingle set of each text."""
        for text in (
            pc.utf8_lower(arrays.filled(texts)).cast(pa.large_binary()).to_pylist()
        ):
            words = text.split()
            yield set(
                zip(*(words[offset:] for offset in range(self.shingle_words)))
            ) or {tuple(words)}

    def sign(self, texts: pa.Array) -> list:
        """Compute each text's MinHash paths, shingle count, *probe* match depth and number of search steps.

        The probe is the text with as many shingles removed as the threshold allows: the worst-case neighbour that must
        be found. The step count is large enough both to reach the theoretical target recall and to find the probe.
        """
        hashes, sizes = self._shingle_hashes(texts)
        starts = arrays.run_offsets(sizes)[:-1]
        splits = np.column_stack(
            [starts, starts + sizes - np.ceil(sizes * self.threshold).astype(np.int64)]
        ).ravel()
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * DEPTH, dtype=np.uint32
            )
            | 1
        )
        hashes, permuted = hashes | 1, np.empty_like(hashes)
        minima = np.array(
            [
                np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), splits)
                for factor in factors
            ]
        )
        excluded_minima, probe_minima = minima.T.reshape(
            len(texts), 2, self.trees, DEPTH
        ).swapaxes(0, 1)

        digits = np.minimum(excluded_minima, probe_minima) >> 1 & (1 << DIGIT_BITS) - 1
        paths = (digits.astype(np.int64) << _SHIFTS).sum(axis=2)
        match_depths = np.logical_and.accumulate(
            probe_minima <= excluded_minima, axis=2
        ).sum(axis=2)
        steps = np.maximum(
            self._step_to(match_depths, np.arange(self.trees)).min(axis=1),
            self._fewest_steps,
        )
        return [
            arrays.lists(paths.ravel(), np.full(len(texts), self.trees)),
            sizes,
            match_depths.max(axis=1),
            steps,
        ]

    def ignored_bits(self, steps: np.ndarray, tree: np.ndarray) -> np.ndarray:
        """Return the number of low-order path bits that need not match in ``tree`` after ``steps`` search steps."""
        return DIGIT_BITS * ((steps + self.trees - 1 - tree) // self.trees)

    def search_depth(self, probes_by_depth: Mapping[int, int]) -> int:
        """Return the greatest depth that meets the target recall both in theory and on the probes, or 1 if none do."""
        total_probes = max(sum(probes_by_depth.values()), 1)
        for depth in range(DEPTH, 1, -1):
            missed = sum(
                count
                for probe_depth, count in probes_by_depth.items()
                if probe_depth < depth
            )
            if (
                max(missed / total_probes, self._expected_misses(depth))
                <= self._allowed_misses
            ):
                return depth
        return 1

    def are_candidates(
        self, left: np.ndarray, right: np.ndarray, tree: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signature pairs to verify in the ``tree`` where they collided.

        A pair is assigned to the first tree with its longest prefix match, provided its ``steps`` reach that depth. It
        is pruned if so few digits match overall that, by Hoeffding's bound, it is very unlikely to meet the threshold.
        """
        diffs = left ^ right
        suffix_digits = np.searchsorted(1 << _SHIFTS[::-1], diffs.min(axis=1), "right")
        best_tree = (diffs >> DIGIT_BITS * suffix_digits[:, None]).argmin(axis=1)
        is_candidate = (best_tree == tree) & (
            self._step_to(DEPTH - suffix_digits, tree) <= steps
        )
        diffs = diffs[is_candidate]
        mismatches = np.bitwise_count(
            ((diffs & _OTHER_BITS) + _OTHER_BITS | diffs) & _TOP_BITS
        ).sum(axis=1)
        total_digits = self.trees * DEPTH
        margin = math.sqrt(
            -math.log(_PRUNING_ERROR_SHARE * (1 - self.target_recall))
            / (2 * total_digits)
        )
        is_candidate[np.flatnonzero(is_candidate)] = (
            mismatches <= (1 - self.threshold + margin) * total_digits
        )
        return is_candidate

    @property
    def _allowed_misses(self) -> float:
        return (1 - _PRUNING_ERROR_SHARE) * (1 - self.target_recall)

    @property
    def _fewest_steps(self) -> int:
        depths = (
            DEPTH
            - self.ignored_bits(
                np.arange(DEPTH * self.trees)[:, None], np.arange(self.trees)
            )
            // DIGIT_BITS
        )
        return int(
            np.argmax((1 - self.threshold**depths).prod(axis=1) <= self._allowed_misses)
        )

    def _step_to(self, depth: np.ndarray, tree: np.ndarray) -> np.ndarray:
        return (DEPTH - depth - 1) * self.trees + tree + 1

    def _expected_misses(self, depth: int) -> float:
        return (1 - self.threshold**depth) ** self.trees

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_utf8_buffers(pc.utf8_lower(arrays.filled(texts)))
        starts, ends, word_counts = arrays.find_word_spans(
            arrays.IS_NON_WHITESPACE[data], offsets
        )
        counts = np.maximum(word_counts - self.shingle_words + 1, 1)
        first = np.repeat(
            arrays.run_offsets(word_counts)[:-1], counts
        ) + arrays.positions_in_runs(counts)
        last = first + np.repeat(np.minimum(word_counts, self.shingle_words), counts)
        return arrays.distinct_per_run(
            arrays.hash_spans(arrays.hash_spans(data, starts, ends), first, last),
            counts,
        )
