"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Emission scores use the features of a line and its two neighbours, and transition
scores cover adjacent labels. Forward-backward gives each line's marginal probability of being good. The document
score is the calibrated, length-weighted mean of these marginals.

With two labels, each message is a single number, the log-odds of good. Message passing is therefore vectorised across
chains, and across the chunks of a very long chain.

During training, the line features of the labelled documents stay in a DataFrame. Tasks sum losses and gradients over
whole chains, and only those sums are collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.llm import arrays
from tricktally.llm.documents import annotate, sample_labelled_documents
from tricktally.llm.fitting import fit_logistic, log_loss, minimise_newton, sigmoid
from tricktally.sources.scratch import checkpoint

# Character classes whose frequencies are used as line features. Lowercase and non-ASCII bytes belong to none of them.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    string.punctuation,
)
_SPACE, _CAPITAL, _FULL_STOP = 0, 1, 3
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ]
)
_N_FEATURES = len(_CHAR_CLASSES) + 9
_N_WEIGHTS = 3 * _N_FEATURES + 3
_SHORT_WORD_LENGTH = 3
_TEXTS_PER_TASK, _LINES_AT_ONCE = 1_000, 20_000
_RIDGE = 1.0
# Chunk size in lines for message passing, and the rounding tolerance within which two messages are considered equal.
_STRETCH_LINES, _ROUNDING = 256, 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. ``transitions[a, b]`` is the score of label ``b`` following label ``a``, where 1 means good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``line_scores``, their weighted mean ``good_share``, the calibrated ``score`` and ``predicted``.

        Lines are split on line feeds and weighted by non-whitespace byte count. ``predicted`` is 1 if the score is at
        least 0.5. Null, empty or blank text scores 0. Rows are scored independently, without a shuffle.

        Texts are never truncated, existing output columns are overwritten, and empty input gives empty output.
        """
        scored = annotate(
            docs,
            self._score,
            ["text"],
            "line_scores array<double>, good_share double, score double",
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _score(self, texts: pa.Array) -> list:
        return self._score_lines(*_extract_line_features(texts))

    def _score_lines(
        self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> list:
        emissions = _emissions(
            (features - self.centre) / self.scale, self.weights, counts
        )
        marginals = line_marginals(emissions, self.transitions, counts)
        raw_scores, has_text = _weighted_means(marginals, lengths, counts)
        scores = (
            sigmoid(self.calibration[0] * raw_scores + self.calibration[1]) * has_text
        )
        return [arrays.lists(marginals, counts), raw_scores, scores]


class _ChainBatch(NamedTuple):
    """A batch of labelled documents: stacked line features, plus each document's line count and label."""

    features: np.ndarray
    counts: np.ndarray
    good: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000, seed: int = 0
) -> QualityModel:
    """Fit the CRF on at most ``sample_rows`` documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Each text is a single chain, and driver memory does not grow with its length. Null labels are ignored.
    If there are no labels, every non-blank text scores 0.5.
    """
    # Partition and sort by a hash of the id to spread duplicate texts across tasks and keep the sums deterministic.
    hashed_labels = labels.select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("lot")
    )
    sample = sample_labelled_documents(docs, hashed_labels, sample_rows, seed)
    partitioned = sample.repartition(
        math.ceil(sample_rows / _TEXTS_PER_TASK), "lot"
    ).sortWithinPartitions("lot")
    with_features = annotate(
        partitioned,
        _line_features_to_arrow,
        ["text"],
        "features array<double>, lengths array<bigint>",
    )
    examples = checkpoint(
        with_features.selectExpr("features", "lengths", "boolean(quality) AS good")
    )

    num_lines, sums, squared_sums = _sum_over_examples(examples, _feature_moments)
    centre = sums / max(num_lines, 1)
    scale = np.sqrt(np.maximum(squared_sums / max(num_lines, 1) - centre**2, 0)) + 0.01

    def minimise_loss(
        loss_fn: Callable[[_ChainBatch, np.ndarray], Sequence], num_parameters: int
    ) -> np.ndarray:
        def evaluate_batch(parameters: np.ndarray, chains: _ChainBatch) -> Sequence:
            return loss_fn(
                chains._replace(features=(chains.features - centre) / scale), parameters
            )

        return minimise_newton(
            lambda parameters: _sum_over_examples(
                examples, partial(evaluate_batch, parameters)
            ),
            num_parameters,
            _RIDGE,
        )

    line_model = minimise_loss(_line_loss, _N_FEATURES + 1)
    weights, transitions = _unpack_parameters(
        minimise_loss(partial(_crf_loss, line_model=line_model), _N_WEIGHTS + 4)
    )
    return _calibrate(
        QualityModel(centre, scale, weights, transitions, np.zeros(2)), examples
    )


def line_marginals(
    emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each line's marginal probability of being good.

    ``emissions`` holds the scores of the good label for concatenated chains of ``counts`` lines each.
    """
    backward_logits = _forward_pass(emissions[::-1], transitions.T, counts[::-1])[::-1]
    return sigmoid(
        _forward_pass(emissions, transitions, counts) + backward_logits - emissions
    )


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute each line's log-odds of being good, given the lines up to and including it.

    All chunks start in parallel from an initial estimate. Each chunk's message then propagates into the next and
    corrects it until they agree. This converges quickly because the influence of earlier lines decays along the chain.
    """
    positions = arrays.positions_in_runs(counts)
    is_chunk_start = positions % _STRETCH_LINES == 0
    has_previous = np.append(positions > 0, False)
    logits = np.where(is_chunk_start, emissions, np.inf)
    active = np.flatnonzero(is_chunk_start)
    while len(active := active[has_previous[active + 1]] + 1):
        incoming = logits[active - 1]
        bad_score, good_score = (
            np.logaddexp(from_bad, incoming + from_good)
            for from_bad, from_good in transitions.T
        )
        old_logits, logits[active] = (
            logits[active],
            emissions[active] + good_score - bad_score,
        )
        active = active[np.abs(logits[active] - old_logits) > _ROUNDING]
    return logits


def _sum_over_examples(
    examples: DataFrame, batch_fn: Callable[[_ChainBatch], Sequence]
) -> list[np.ndarray]:
    """Sum the arrays that ``batch_fn`` returns over all example batches. Each task emits one row of partial sums."""
    templates = list(
        map(
            np.asarray,
            batch_fn(
                _ChainBatch(
                    np.empty((0, _N_FEATURES)), np.empty(0, int), np.empty(0, bool)
                )
            ),
        )
    )
    *split_indices, size = np.cumsum([template.size for template in templates])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for rows in arrays.iter_batch_slices(
                batch["lengths"].value_lengths().to_numpy(), _LINES_AT_ONCE
            ):
                features, _, counts = _line_features_from_arrow(
                    batch["features"][rows], batch["lengths"][rows]
                )
                results = batch_fn(
                    _ChainBatch(
                        features,
                        counts,
                        batch["good"][rows].to_numpy(zero_copy_only=False),
                    )
                )
                sums += np.concatenate(results, axis=None)
        yield pa.record_batch({"sums": [sums]})

    sums = sum(
        (
            row.sums
            for row in examples.mapInArrow(
                sum_partition, "sums array<double>"
            ).collect()
        ),
        np.zeros(size),
    )
    return [
        part.reshape(template.shape)
        for part, template in zip(np.split(sums, split_indices), templates)
    ]


def _feature_moments(chains: _ChainBatch) -> list:
    return [
        len(chains.features),
        chains.features.sum(axis=0),
        np.square(chains.features).sum(axis=0),
    ]


def _line_loss(chains: _ChainBatch, line_model: np.ndarray) -> list:
    """Return the loss, gradient and Hessian of a logistic model that predicts a document's label from one line."""
    design = _with_bias(chains.features)
    labels = np.repeat(chains.good, chains.counts)
    probs = sigmoid(logits := design @ line_model)
    return [
        log_loss(logits, labels),
        (probs - labels) @ design,
        (design.T * (probs * (1 - probs))) @ design,
    ]


def _crf_loss(
    chains: _ChainBatch, parameters: np.ndarray, line_model: np.ndarray
) -> list:
    """Return the negative log-likelihood of the line labels, with its gradient and Gauss-Newton Hessian.

    The likelihood factorises into the probability of each label given the previous one. This reduces to a logistic
    loss whose logits include the backward message and whose design matrix is their Jacobian in the parameters.
    """
    (features, counts, doc_labels), (weights, transitions) = chains, _unpack_parameters(
        parameters
    )
    labels = _infer_line_labels(features, counts, doc_labels, line_model)
    has_previous = arrays.positions_in_runs(counts) > 0
    backward_logits = _forward_pass(
        _emissions(features, weights, counts)[::-1], transitions.T, counts[::-1]
    )[::-1]
    incoming_grad = (
        np.array([[-1, 1, 0, 0], [0, 0, -1, 1]])[np.roll(labels, 1)]
        * has_previous[:, None]
    )
    probs = sigmoid(logits := backward_logits + incoming_grad @ transitions.ravel())
    # Probability that the next line is good, given that the current line is bad or good, respectively.
    prob_if_bad, prob_if_good = sigmoid(
        np.roll(backward_logits, -1) + np.diff(transitions)
    )
    has_next = np.roll(has_previous, -1)
    outgoing_grad = (
        np.column_stack([prob_if_bad - 1, -prob_if_bad, 1 - prob_if_good, prob_if_good])
        * has_next[:, None]
    )

    gradient = np.zeros(len(parameters))
    hessian = np.zeros((len(parameters), len(parameters)))
    carry = 0
    for chunk in (
        slice(start, start + _LINES_AT_ONCE)
        for start in reversed(range(0, len(labels), _LINES_AT_ONCE))
    ):
        local_grad = np.column_stack(
            [_context_features(features, counts, chunk), outgoing_grad[chunk]]
        )
        jacobian = _accumulate_backward(
            local_grad,
            (prob_if_good[chunk] - prob_if_bad[chunk]) * has_next[chunk],
            carry,
        )
        carry = jacobian[0].copy()
        jacobian[:, -4:] += incoming_grad[chunk]
        gradient += (probs[chunk] - labels[chunk]) @ jacobian
        hessian += (jacobian.T * (probs[chunk] * (1 - probs[chunk]))) @ jacobian
    return [log_loss(logits, labels), gradient, hessian]


def _accumulate_backward(
    rows: np.ndarray, factors: np.ndarray, carry: np.ndarray | int
) -> np.ndarray:
    """Compute the reverse scan ``rows[i] += factors[i] * rows[i + 1]`` in place, using recursive doubling.

    ``carry`` is the accumulated value that follows the last row.
    """
    rows[-1] += factors[-1] * carry
    factors, stride = factors[:-1], 1
    while (np.abs(factors) > _ROUNDING).any():
        rows[:-stride] += factors[:, None] * rows[stride:]
        factors = factors[:-stride] * factors[stride:]
        stride = 2 * stride
    return rows


def _unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def _calibrate(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Return the model with a logistic calibration fitted to the raw scores and labels of the non-blank examples."""

    def compute_raw_scores(features: pa.Array, lengths: pa.Array) -> list:
        return model._score_lines(*_line_features_from_arrow(features, lengths))[1:2]

    scored = annotate(
        examples.filter("array_max(lengths) > 0"),
        compute_raw_scores,
        ["features", "lengths"],
        "share double",
    )
    raw_scores, doc_labels = (
        column.to_numpy() for column in scored.select("share", "good").toArrow().columns
    )
    return replace(
        model, calibration=fit_logistic(_with_bias(raw_scores), doc_labels, ridge=0.01)
    )


def _infer_line_labels(
    features: np.ndarray,
    counts: np.ndarray,
    doc_labels: np.ndarray,
    line_model: np.ndarray,
) -> np.ndarray:
    """Infer line labels from document labels.

    All lines of a good document are good. Bad documents often contain some good lines, so only the lowest-scoring
    line is always labelled bad. The others are labelled bad if ``line_model`` classifies them as bad.
    """
    doc_indices = arrays.run_ids(counts)
    logits = features @ line_model[:-1] + line_model[-1]
    min_logits = np.full(len(counts), np.inf)
    np.minimum.at(min_logits, doc_indices, logits)
    return (
        doc_labels[doc_indices] | (logits > np.maximum(min_logits[doc_indices], 0))
    ).astype(np.int64)


def _weighted_means(
    marginals: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices = arrays.run_ids(counts)
    totals = np.bincount(doc_indices, lengths, len(counts))
    return (
        np.bincount(doc_indices, marginals * lengths, len(counts))
        / np.maximum(totals, 1),
        totals > 0,
    )


def _context_features(
    features: np.ndarray, counts: np.ndarray, line_slice: slice = slice(None)
) -> np.ndarray:
    """Concatenate the selected lines' features with those of their neighbours, zero-padded at document boundaries."""
    indices = np.arange(len(features))[line_slice]
    is_doc_start = np.append(arrays.positions_in_runs(counts) == 0, True)
    is_first = is_doc_start[indices, None]
    is_last = is_doc_start[indices + 1, None]
    previous_features = np.where(is_first, 0, features[indices - 1])
    next_features = np.where(
        is_last, 0, features.take(indices + 1, axis=0, mode="wrap")
    )
    return _with_bias(
        np.column_stack(
            [features[indices], previous_features, next_features, is_first, is_last]
        )
    )


def _emissions(
    features: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute emission scores, equivalent to ``_context_features(features, counts) @ weights``.

    This avoids materialising the context matrix, which would be huge for a text with many short lines.
    """
    current, for_next, for_previous = (
        (features * part).sum(axis=1) for part in weights[:-3].reshape(3, -1)
    )
    is_first, (start_weight, end_weight, bias) = (
        arrays.positions_in_runs(counts) == 0,
        weights[-3:],
    )
    from_previous = np.where(is_first, start_weight, np.roll(for_next, 1))
    return (
        current
        + from_previous
        + np.roll(np.where(is_first, end_weight, for_previous), -1)
        + bias
    )


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _line_features_to_arrow(texts: pa.Array) -> list[pa.Array]:
    features, lengths, counts = _extract_line_features(texts)
    return [
        arrays.lists(features.ravel(), counts * _N_FEATURES),
        arrays.lists(lengths, counts),
    ]


def _line_features_from_arrow(
    features: pa.ListArray, lengths: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = lengths.value_lengths().to_numpy()
    return (
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        lengths.flatten().to_numpy(),
        counts,
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and non-whitespace byte count of each line, and the line count of each text."""
    lines_by_doc = pc.split_pattern(arrays.filled(texts), "\n")
    counts = pc.list_value_length(lines_by_doc).to_numpy()
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    data, offsets = arrays.to_utf8_buffers(lines)
    sizes = np.diff(offsets)
    char_classes = _CHAR_CLASS_BY_BYTE[data]
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        arrays.run_ids(sizes) * num_classes + char_classes,
        minlength=len(lines) * num_classes,
    ).reshape(-1, num_classes)

    starts, ends, word_counts = arrays.find_word_spans(char_classes != _SPACE, offsets)
    hashes = arrays.hash_spans(data, starts, ends)
    line_indices = arrays.run_ids(word_counts)
    repeated_word_lines = line_indices[1:][
        (hashes[1:] == hashes[:-1]) & (line_indices[1:] == line_indices[:-1])
    ]
    line_keys = (
        arrays.run_ids(counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    _, key_indices, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    lengths = sizes - class_counts[:, _SPACE]
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    padded_classes = np.append(char_classes, _SPACE)
    features = [
        np.sqrt(class_counts[:, :-1] / np.maximum(sizes, 1)[:, None]),
        sizes == 0,
        np.log1p(word_counts),
        np.log1p(lengths * inv_word_counts),
        np.bincount(
            line_indices[ends - starts <= _SHORT_WORD_LENGTH], minlength=len(lines)
        )
        * inv_word_counts,
        np.bincount(repeated_word_lines, minlength=len(lines)) * inv_word_counts,
        (word_counts - arrays.distinct_per_run(hashes, word_counts)[1])
        * inv_word_counts,
        (sizes > 0) & (key_counts[key_indices] > 1),
        (sizes > 0) & (padded_classes[offsets[:-1]] == _CAPITAL),
        (sizes > 0) & (padded_classes[offsets[1:] - 1] == _FULL_STOP),
    ]
    return np.column_stack(features), lengths, counts
