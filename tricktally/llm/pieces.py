"""SentencePiece segmentation sampling with lossless decoding (subword regularisation; Kudo, 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths that reach each
position. Backward sampling then starts at the end and samples each piece in proportion to the weight of the paths
through it. A full segmentation is thus sampled exactly in proportion to its probability raised to ``alpha``.

If a pair of adjacent bytes occurs in no piece, every segmentation has a boundary between them. These boundaries split
a text into independent *words*, even in scripts without spaces. Forward filtering runs once per distinct word in a
batch, and sampling is vectorised over all occurrences. Each random draw is a hash of the row key and the text position.

A run of dashes or spaces forms one long word, which gains nothing from vectorising across words. Only its weights are
computed sequentially. Its CDFs and samples are computed for all bytes at once, and backtracking follows those samples.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tricktally.llm import arrays
from tricktally.llm.documents import annotate

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Number of steps vectorised across words, and the chunk size in bytes for filtering the remainder of longer words.
_SHARED_STEPS, _STRETCH_BYTES = 128, 1 << 14


@dataclass(frozen=True)
class _Trie:
    """Double-array trie over piece bytes. ``base[node] + byte`` is a child of ``node`` if its ``parent`` matches."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> _Trie:
        branches: dict[bytes, set[int]] = {}
        for piece_bytes in pieces:
            for length, byte in enumerate(piece_bytes):
                branches.setdefault(piece_bytes[:length], set()).add(byte)
        size = (
            sum(
                max(next_bytes) - min(next_bytes) + 1
                for next_bytes in branches.values()
            )
            + 2 * 256
        )
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, -1, np.int32),
            np.full(size, -1, np.int32),
        )
        nodes, next_free = {b"": 0}, 256
        for prefix, next_bytes in branches.items():
            trie.base[nodes[prefix]] = base = next_free - min(next_bytes)
            for byte in next_bytes:
                nodes[prefix + bytes([byte])] = base + byte
                trie.parent[base + byte] = nodes[prefix]
            next_free = base + max(next_bytes) + 1
        trie.piece[[nodes[piece_bytes] for piece_bytes in pieces]] = list(
            pieces.values()
        )
        return trie

    def pieces_ending_at(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one column per input byte with the ids of the pieces ending there, shortest first, padded with -1."""
        continues_word = np.ones(len(data) + 1, bool)
        continues_word[offsets] = False
        match_counts = np.zeros(len(data), np.int16)
        matches = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(positions):
            children = self.base.take(nodes) + data.take(positions)
            matched = np.flatnonzero(self.parent.take(children) == nodes)
            positions = positions.take(matched)
            nodes = children.take(matched)
            pieces = self.piece.take(nodes)
            ends = positions[pieces >= 0]
            matches.append((match_counts[ends], ends, pieces[pieces >= 0]))
            match_counts[ends] += 1
            active = np.flatnonzero(continues_word.take(positions + 1))
            positions = positions.take(active) + 1
            nodes = nodes.take(active)
        table = np.full((match_counts.max(initial=1), len(data)), -1, np.int32)
        for ranks, ends, pieces in matches:
            table[ranks, ends] = pieces
        return table


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback. ``apart[256 * a + b]`` is true if no piece has byte pair a, b."""

    spellings: pa.LargeBinaryArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    apart: np.ndarray
    trie: _Trie

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors do not need the file.

        Unigram scores are log probabilities. BPE scores are only ranks, so probabilities are derived from Zipf's law.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        bytes_by_id = {
            piece_id: piece_bytes for piece_bytes, piece_id in regular_pieces.items()
        }
        bytes_by_id.update(
            (piece_id, bytes([byte])) for byte, piece_id in enumerate(byte_ids)
        )
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        is_boundary = np.ones(256 * 256, bool)
        is_boundary[
            [
                256 * a + b
                for piece_bytes in regular_pieces
                for a, b in pairwise(piece_bytes)
            ]
        ] = False
        return cls(
            spellings,
            scores,
            np.array(byte_ids, np.int32),
            is_boundary,
            _Trie.of(regular_pieces),
        )

    def encode(
        self,
        docs: DataFrame,
        alpha: float = 0.5,
        seed: int = 0,
        key: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Add a sampled segmentation ``piece_ids``, its length ``n_pieces`` and a round-trip check ``lossless``.

        An ``alpha`` of 0 samples segmentations uniformly, and a large value selects the most likely one. Output is
        deterministic for the same ``key`` columns, text and ``seed``, including for null keys and duplicate rows.
        A space is prepended to the text, and no normalisation is applied.

        Empty text gives no pieces; null text gives null ``piece_ids`` and a count of 0. Texts are never truncated,
        existing output columns are overwritten, and empty input gives empty output.
        """

        def encode_batch(texts: pa.Array, seeds: pa.Array) -> list:
            ids, counts = self._sample(
                arrays.filled(texts), seeds.to_numpy().view(np.uint64), alpha
            )
            lossless = pc.equal(
                self._spell(ids, counts), arrays.filled(texts).cast(pa.large_binary())
            )
            return [
                pc.if_else(texts.is_valid(), arrays.lists(ids, counts), None),
                counts,
                lossless,
            ]

        inputs = ["text", F.xxhash64(F.lit(seed), *key)]
        return annotate(
            docs,
            encode_batch,
            inputs,
            "piece_ids array<int>, n_pieces long, lossless boolean",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``piece_ids`` into a ``text`` column, which is null where ``piece_ids`` is null.

        Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batch(pieces: pa.Array) -> list:
            counts = pc.list_value_length(pieces).fill_null(0).to_numpy()
            byte_strings = self._spell(
                pieces.flatten().fill_null(-1).to_numpy(), counts
            ).to_pylist()
            return [
                pc.if_else(
                    pieces.is_valid(),
                    [text.decode(errors="replace") for text in byte_strings],
                    None,
                )
            ]

        return annotate(encoded, decode_batch, ["piece_ids"], "text string")

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> pa.LargeBinaryArray:
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = arrays.to_utf8_buffers(
            self.spellings.take(valid_ids).fill_null(b"")
        )
        texts = arrays.to_binary_array(data, offsets[arrays.run_offsets(counts)])
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text and return the flattened piece ids and the piece count per text."""
        data, offsets = arrays.to_utf8_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_word_start = np.append(
            self.apart.take(np.roll(data, 1).astype(np.uint16) << 8 | data), True
        )
        is_word_start[offsets] = True
        boundaries = np.flatnonzero(is_word_start)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        word_data, word_offsets = arrays.to_utf8_buffers(words.dictionary)
        lengths = pc.binary_length(self.spellings).to_numpy()
        pieces, cdf = self._filter_forward(word_data, word_offsets, lengths, alpha)

        def sample_pieces(
            positions: np.ndarray, shift: np.ndarray, salt: np.ndarray
        ) -> np.ndarray:
            uniform_draws = (
                arrays.splitmix64(salt + positions.view(np.uint64)) >> 40
            ).astype(np.float32) / (1 << 24)
            columns = positions + shift
            choices = np.zeros(len(positions), np.int16)
            for row in cdf[:-1]:
                choices += row.take(columns) <= uniform_draws
            return pieces[choices, columns]

        # Sample each occurrence backward from its last byte. Adding ``shift`` maps a text position to a lattice column.
        starts, positions = boundaries[:-1], boundaries[1:] - 1
        shift = word_offsets[words.indices.to_numpy()] - starts
        salt = np.repeat(
            seeds - offsets[:-1].view(np.uint64),
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        for _ in range(min(np.diff(word_offsets).max(initial=0), _SHARED_STEPS)):
            sampled_ids[positions] = piece_ids = sample_pieces(positions, shift, salt)
            positions = positions - lengths.take(piece_ids)
            active = np.flatnonzero(positions >= starts)
            starts, positions, shift, salt = (
                values.take(active) for values in (starts, positions, shift, salt)
            )
        for word_index, remaining in enumerate(map(np.arange, starts, positions + 1)):
            piece_ids = sample_pieces(remaining, shift[word_index], salt[word_index])
            path = _backtrack(lengths.take(piece_ids).tolist())
            sampled_ids[remaining[path]] = piece_ids[path]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], np.diff(np.searchsorted(ends, offsets))

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward filtering and return the candidate pieces ending at each byte and their CDF by path weight."""
        pieces = self.trie.pieces_ending_at(data, offsets)
        pieces[0] = np.where(pieces[0] < 0, self.byte_ids[data], pieces[0])
        # Append a zero-weight sentinel for the padding id -1.
        scores = np.append(alpha * self.log_probabilities, -np.inf)
        lengths = np.append(lengths, 0)
        word_lengths = np.diff(offsets)
        # Each word has one extra lattice position for its start, where the log weight is 0.
        end_positions = np.arange(1, len(data) + 1) + arrays.run_ids(word_lengths)
        log_weights = np.zeros(len(data) + len(word_lengths))
        cdf = np.ones(pieces.shape, np.float32)
        for step, indices in enumerate(
            islice(arrays.iter_indices_by_position(word_lengths), _SHARED_STEPS)
        ):
            candidates = pieces[: step + 1].take(indices, axis=1)
            positions = end_positions.take(indices)
            path_scores = log_weights.take(
                positions - lengths.take(candidates)
            ) + scores.take(candidates)
            log_weights[positions], cdf[: step + 1, indices] = _logsumexp_and_cdf(
                path_scores
            )

        remaining = np.flatnonzero(
            arrays.positions_in_runs(word_lengths) >= _SHARED_STEPS
        )
        for start in range(0, len(remaining), _STRETCH_BYTES):
            indices = remaining[start : start + _STRETCH_BYTES]
            candidates = pieces.take(indices, axis=1)
            positions = end_positions.take(indices)
            edge_starts = positions - lengths.take(candidates)
            edge_scores = scores.take(candidates)
            for position, incoming_starts, incoming_scores in zip(
                positions.tolist(), edge_starts.T, edge_scores.T
            ):
                log_weights[position] = np.logaddexp.reduce(
                    log_weights[incoming_starts] + incoming_scores
                )
            _, cdf[:, indices] = _logsumexp_and_cdf(
                log_weights.take(edge_starts) + edge_scores
            )
        return pieces, cdf


def _logsumexp_and_cdf(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the cumulative distribution of each column of log weights."""
    column_max = log_weights.max(axis=0)
    sums = np.exp(log_weights - column_max)
    for row in range(1, len(sums)):
        sums[row] += sums[row - 1]
    return column_max + np.log(sums[-1]), sums / sums[-1]


def _backtrack(steps: list[int]) -> list[int]:
    """Return the positions visited by starting at the last one and repeatedly moving back by ``steps[position]``."""
    path, position = [], len(steps) - 1
    while position >= 0:
        path.append(position)
        position -= steps[position]
    return path
