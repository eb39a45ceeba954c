"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Each text is lower-cased and split into fixed-length windows. A window passes through a byte embedding, convolution
filters of several widths, max pooling and a softmax layer over the languages. The prediction for a text averages the
probabilities of all its windows, weighted by their number of non-padding bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.llm import arrays
from tricktally.llm.documents import (
    annotate,
    collect_examples,
    sample_labelled_documents,
)
from tricktally.llm.fitting import minimise_adam, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Pads the last window of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_EMBEDDING_SIZE = 8
# Windows per matrix multiplication, kept small so that the activations fit in the CPU cache.
_BATCH_WINDOWS = 32
_WINDOWS_PER_STEP = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Each filter is a column, zero-padded at the end to the widest filter's size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its mean probability ``score``, breaking ties by language sort order.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Rows are scored independently, without a shuffle.

        Texts are never truncated, existing output columns are overwritten, and empty input returns no rows.
        """
        return annotate(docs, self._predict, ["text"], "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        windows, counts = _split_into_windows(texts)
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(
                _receptive_fields(windows[batch], self._width)
            ).max(axis=0)
        _, probs = self._classify(pooled.astype(np.float64))
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            arrays.run_ids(counts),
            probs * (windows != _PADDING).sum(axis=1, keepdims=True),
        )
        predictions = np.where(
            counts > 0,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return [
            predictions,
            scores.max(axis=1) / np.where(counts > 0, scores.sum(axis=1), 1),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameter arrays."""
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy loss over labelled windows and its gradient for each parameter."""
        patches = _receptive_fields(windows, self._width)
        rows = np.arange(len(windows))
        activations = self._responses(patches)
        hidden, probs = self._classify(activations.max(axis=0))
        grad_logits = (probs - np.eye(len(self.languages))[labels]) / len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        # With max pooling, only the patch with the highest activation contributes to a filter's gradient.
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        inputs = self.embeddings[max_patches].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return -np.log(probs[rows, labels] + 1e-30).mean(), [
            np.column_stack(
                [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_inputs.T]
            ),
            np.einsum("wfi,wf->if", inputs, grad_pooled),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    @property
    def _width(self) -> int:
        return len(self.filters) // _EMBEDDING_SIZE

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)


def fit_languages(
    docs: DataFrame,
    sample_rows: int = 8_000,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the full texts of at most ``sample_rows`` documents that have a ``lang`` and an id.

    Each step uses a new mini-batch of windows sampled from anywhere in those texts, with every text weighted equally
    regardless of length. Sampling runs on the executors, so the driver collects only the windows needed for training.
    Texts without letters are ignored. If there are no training examples, the model has no languages.
    """
    sample = sample_labelled_documents(
        docs, docs.select("doc_id", "lang"), sample_rows, seed
    )
    draws = math.ceil(steps * _WINDOWS_PER_STEP / max(sample.count(), 1))
    inputs = ["text", F.xxhash64(F.lit(seed), "text")]
    annotated = annotate(
        sample,
        lambda texts, salts: [_sample_windows(texts, salts, draws)],
        inputs,
        "windows binary",
    )
    table = collect_examples(annotated.filter("length(windows) > 0"), "lang", "windows")
    windows = np.frombuffer(b"".join(table["windows"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    labels = np.repeat(
        language_ids, pc.binary_length(table["windows"]).to_numpy() // WINDOW_BYTES
    )

    rng = np.random.default_rng(seed)
    mask = (
        np.arange(max(widths) * _EMBEDDING_SIZE)[:, None]
        < np.repeat(widths, filters_per_width) * _EMBEDDING_SIZE
    )
    initial_params = [
        rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], len(languages))),
        np.zeros(len(languages)),
    ]
    model = LanguageModel(
        tuple(languages), *(values.astype(np.float32) for values in initial_params)
    )
    batches = iter(np.resize(rng.permutation(len(windows)), (steps, _WINDOWS_PER_STEP)))

    def compute_gradients() -> list[np.ndarray]:
        indices = next(batches)
        # Truncate about half of the windows to simulate short texts.
        lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(_WINDOWS_PER_STEP, 1))
        truncated = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[indices], _PADDING
        )
        _, (grad_embeddings, grad_filters, *other_grads) = model.loss_and_gradients(
            truncated, labels[indices]
        )
        return [grad_embeddings, grad_filters * mask, *other_grads]

    if len(windows):
        minimise_adam(model.parameters, compute_gradients, steps, rate=0.02)
    return model


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded byte windows and the window count per text. Texts without letters have no windows."""
    texts = arrays.filled(texts)
    data, offsets = arrays.to_utf8_buffers(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), "")
    )
    sizes = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -sizes % WINDOW_BYTES), _PADDING)
    return padded.reshape(-1, WINDOW_BYTES), -(-sizes // WINDOW_BYTES)


def _receptive_fields(windows: np.ndarray, width: int) -> np.ndarray:
    """Return the bytes in each receptive field, indexed by position, window and offset within the filter."""
    padded = np.full((WINDOW_BYTES + width - 1, len(windows)), _PADDING)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, width, axis=0)


def _sample_windows(texts: pa.Array, salts: pa.Array, draws: int) -> pa.Array:
    """Sample ``draws`` windows uniformly with replacement from each text that has any, concatenated per text."""
    windows, counts = _split_into_windows(texts)
    sample_counts = draws * (counts > 0)
    text_ids = arrays.run_ids(sample_counts)
    hashes = arrays.splitmix64(
        (salts.to_numpy()[text_ids] + arrays.positions_in_runs(sample_counts)).view(
            np.uint64
        )
    )
    sampled = windows[
        arrays.run_offsets(counts)[text_ids]
        + (hashes >> 1).view(np.int64) % counts[text_ids]
    ]
    return arrays.to_binary_array(
        sampled.ravel(), arrays.run_offsets(sample_counts * WINDOW_BYTES)
    )
