"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are word presence and the probabilities of the preceding categories.
During training those probabilities are out-of-fold predictions, so a later model learns how reliable the earlier ones
are on unseen text. Word weights are sparse and non-negative: padding a toxic text with harmless words cannot get it
past the filter, and a long clean text does not score higher just because of its length.

Word counting and feature selection run in Spark. Only the selected words are collected, so training memory scales
with the number of examples and the model size, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm import arrays
from tricktally.llm.documents import annotate, sample_labelled_documents
from tricktally.llm.fitting import minimise_adam, sigmoid
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics

# Common English insults. Only used to categorise toxic examples; toxicity itself is learned from the labels.
INSULTS = (
    "bastard",
    "cretin",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
)
SAMPLE_ROWS = 20_000

_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_MIN_LIFT = 5
_WORD_PENALTY, _CHAIN_RIDGE = 0.15, 0.1
# Fraction of words masked in each training step, so that words that always co-occur still learn their own weights.
_DROPOUT = 0.3

# Identifies one regression: (category index in the chain, held-out fold).
_FitKey = tuple[int, int]
_NO_FOLD = -1


@dataclass(frozen=True)
class _PresenceMatrix:
    """A sparse binary document-term matrix: text ``rows[i]`` contains vocabulary word ``words[i]``."""

    rows: np.ndarray
    words: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, texts: pa.ListArray, vocabulary: np.ndarray) -> _PresenceMatrix:
        """Build the matrix from texts given as lists of distinct words."""
        word_indices = pc.index_in(texts.flatten(), pa.array(vocabulary))
        positions = pc.indices_nonzero(word_indices.is_valid()).to_numpy()
        rows = np.searchsorted(
            np.cumsum(texts.value_lengths(), dtype=positions.dtype), positions, "right"
        )
        return cls(
            rows, word_indices.drop_null().to_numpy().astype(np.intp), len(texts)
        )

    def times(self, weights: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        """Multiply the matrix by the ``weights`` vector, using ``values`` as its non-zero entries."""
        return np.bincount(self.rows, weights.take(self.words) * values, self.n_rows)


@dataclass(frozen=True)
class _CategoryModel:
    """The linear model for one category."""

    vocabulary: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(self, texts: pa.ListArray, earlier: np.ndarray) -> np.ndarray:
        """Predict this category's probability per text. ``earlier`` has a probability column per preceding category."""
        word_scores = _PresenceMatrix.of(texts, self.vocabulary).times(
            self.word_weights
        )
        return sigmoid(
            word_scores + (earlier * self.chain_weights).sum(axis=1) + self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain. The last category is the overall toxicity label."""

    categories: tuple[str, ...]
    links: tuple[_CategoryModel, ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` for each category, and ``toxic``: whether the last probability exceeds ``threshold``.

        Each row is scored independently on its full text, without a shuffle, so duplicate rows get the same scores. A
        null or empty text gets the same probabilities as any text with no vocabulary words.

        Texts are never truncated, existing output columns are overwritten, and empty input gives empty output.
        """
        output_schema = ", ".join(
            f"`p_{category}` double" for category in self.categories
        )
        scored = annotate(docs, self._probabilities, ["text"], output_schema)
        return scored.withColumn("toxic", F.col(f"p_{self.categories[-1]}") > threshold)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic rows, leaving the input columns unchanged."""
        packed = docs.select("text", F.struct("*").alias("row"))
        return self.score(packed, threshold).filter("NOT toxic").select("row.*")

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        words = _distinct_word_hashes(texts)
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            probabilities = np.column_stack(
                [probabilities, model.predict(words, probabilities)]
            )
        return probabilities.T


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    folds: int = 3,
    seed: int = 0,
) -> ToxicityChain:
    """Fit a classifier chain, in the order of ``categories``, on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null are ignored. A category without positive
    examples is never predicted, so without any labels nothing is classified as toxic.
    """
    return _fit(
        sample_labelled_documents(
            docs, labels.select("doc_id", *categories), sample_rows, seed
        ),
        categories,
        folds,
    )


def fit_chain_from_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    sample_rows: int = SAMPLE_ROWS,
    folds: int = 3,
    seed: int = 0,
) -> ToxicityChain:
    """Fit a chain like ``fit_chain``, from labels that only have a binary ``toxic`` column.

    The chain is ``insult`` (toxic, with one of the ``insults``), ``other_abuse`` (toxic, with none), then ``toxic``.
    """
    sample = sample_labelled_documents(
        docs, labels.select("doc_id", "toxic"), sample_rows, seed
    )
    is_toxic = F.col("toxic").cast("boolean")
    has_insult = F.arrays_overlap(
        F.split(F.lower("text"), r"\P{L}+"), F.lit(list(insults))
    )
    examples = sample.withColumns(
        {"insult": is_toxic & has_insult, "other_abuse": is_toxic & ~has_insult}
    )
    return _fit(examples, ["insult", "other_abuse", "toxic"], folds)


def _fit(sample: DataFrame, categories: Sequence[str], folds: int) -> ToxicityChain:
    examples = _build_examples(sample, categories, folds)
    indices = range(len(categories))
    fit_keys = [(i, _NO_FOLD) for i in indices] + [
        (i, fold) for i in indices[:-1] for fold in range(folds)
    ]
    vocabularies = _select_predictive_words(examples, fit_keys)
    table = _collect_with_vocabulary(
        examples, np.unique(np.concatenate(list(vocabularies.values())))
    )
    texts = table["words"].combine_chunks()
    fold_ids = table["fold"].to_numpy()

    models = []
    chain_features = np.empty((len(table), 0))
    for i in indices:
        labels = pc.list_element(table["truths"], i).to_numpy()
        models.append(
            _fit_link(
                texts,
                chain_features,
                labels,
                np.ones(len(table), bool),
                vocabularies[i, _NO_FOLD],
            )
        )
        if len(models) < len(categories):
            oof_predictions = np.empty(len(table))
            for fold in range(folds):
                held_out = fold_ids == fold
                model = _fit_link(
                    texts, chain_features, labels, ~held_out, vocabularies[i, fold]
                )
                oof_predictions[held_out] = model.predict(texts, chain_features)[
                    held_out
                ]
            chain_features = np.column_stack([chain_features, oof_predictions])
    return ToxicityChain(tuple(categories), tuple(models))


def _build_examples(
    sample: DataFrame, categories: Sequence[str], folds: int
) -> DataFrame:
    """Build training examples with each text's distinct ``words``, ``fold`` and per-category labels (``truths``).

    Texts are deduplicated, or the ordinary words of a repeated text would look predictive. The minimum label array
    among the duplicates is kept.
    """
    labelled = sample.select(
        "text",
        F.array(*(F.col(name).cast("boolean") for name in categories)).alias("truths"),
    )
    tokenized = annotate(
        labelled,
        lambda texts: [_distinct_word_hashes(texts)],
        ["text"],
        "words array<int>",
    )
    by_text = tokenized.groupBy(*to_aliased_columns(text_hash="xxhash64(text)"))
    deduplicated = by_text.agg(
        *to_aliased_columns(truths="min(truths)", words="first(words)")
    )
    return checkpoint(with_columns(deduplicated, fold=f"pmod(text_hash, {folds})"))


def _select_predictive_words(
    examples: DataFrame, fit_keys: Sequence[_FitKey]
) -> dict[_FitKey, np.ndarray]:
    """Select, for each fit, the words with a high and statistically significant lift in its positive examples.

    By the Chernoff bound, fewer than one candidate word is expected to pass by chance. Additional spurious words would
    get small weights, which add up to a false positive in a long text.
    """
    counts_template = "struct(count_if(fold != {1} AND truths[{0}]) AS hits, count_if(fold != {1}) AS texts)"
    counts_agg = F.array(
        *(F.expr(counts_template.format(*key)) for key in fit_keys)
    ).alias("tallies")
    totals = examples.agg(counts_agg).first().tallies
    by_word = (
        examples.selectExpr("fold", "truths", "explode(words) AS word")
        .groupBy("word")
        .agg(counts_agg)
    )
    counts = by_word.selectExpr("word", "posexplode(tallies) AS (fit, tally)").select(
        "fit", "word", "tally.*"
    )
    words_per_fit = {f"fit_{i}": f"count_if(fit = {i})" for i in range(len(fit_keys))}
    candidates, metrics = checkpoint_with_metrics(
        counts.filter("hits > 0"), **words_per_fit
    )

    candidates = with_columns(
        candidates,
        misses="texts - hits",
        positives=F.lit([float(total.hits) for total in totals])[F.col("fit")],
        negatives=F.lit([float(total.texts - total.hits) for total in totals])[
            F.col("fit")
        ],
        words_tried=F.lit([metrics[name] for name in words_per_fit])[F.col("fit")],
    )
    llr_sql = "hits * ln(hits / (rate * positives)) + if(misses > 0, misses * ln(misses / (rate * negatives)), 0)"
    high_lift = candidates.filter(
        f"hits * negatives >= {_MIN_LIFT} * misses * positives"
    )
    selected = with_columns(high_lift, rate="texts / (positives + negatives)").filter(
        f"{llr_sql} > log1p(words_tried)"
    )
    fit_indices, words = (
        column.to_numpy() for column in selected.select("fit", "word").toArrow().columns
    )
    return {key: np.sort(words[fit_indices == i]) for i, key in enumerate(fit_keys)}


def _collect_with_vocabulary(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect the examples in a deterministic order, dropping out-of-vocabulary words."""

    def filter_to_vocabulary(texts: pa.ListArray) -> list[pa.ListArray]:
        presence = _PresenceMatrix.of(texts, vocabulary)
        return [
            arrays.lists(
                vocabulary[presence.words],
                np.bincount(presence.rows, minlength=len(texts)),
            )
        ]

    return (
        annotate(examples, filter_to_vocabulary, ["words"], "words array<int>")
        .toArrow()
        .sort_by("text_hash")
    )


def _fit_link(
    texts: pa.ListArray,
    earlier: np.ndarray,
    truth: np.ndarray,
    among: np.ndarray,
    vocabulary: np.ndarray,
) -> _CategoryModel:
    """Fit a logistic regression on the vocabulary words, using the rows selected by the boolean mask ``among``."""
    presence = _PresenceMatrix.of(texts.filter(among), vocabulary)
    rng = np.random.default_rng(0)
    earlier, truth = earlier[among], truth[among]
    weights = np.zeros(len(vocabulary))
    chain_weights = np.zeros(earlier.shape[1])
    bias = np.log([(truth.sum() + 0.1) / ((~truth).sum() + 1)])

    def compute_gradients() -> list[np.ndarray]:
        keep_mask = rng.random(len(presence.rows)) >= _DROPOUT
        errors = (
            sigmoid(presence.times(weights, keep_mask) + earlier @ chain_weights + bias)
            - truth
        )
        word_grad = np.bincount(
            presence.words, errors.take(presence.rows) * keep_mask, len(vocabulary)
        )
        return [
            word_grad + _WORD_PENALTY,
            errors @ earlier + _CHAIN_RIDGE * chain_weights,
            errors.sum(keepdims=True),
        ]

    minimise_adam(
        [weights, chain_weights, bias],
        compute_gradients,
        steps=200,
        rate=0.4,
        non_negative=[weights],
    )
    return _CategoryModel(
        vocabulary[weights > 0], weights[weights > 0], chain_weights, float(bias[0])
    )


def _distinct_word_hashes(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words and return their distinct hashes."""
    data, offsets = arrays.to_utf8_buffers(pc.utf8_lower(arrays.filled(texts)))
    in_word = _IS_LETTER[data]
    # Characters with these UTF-8 lead bytes are quotes, dashes, spaces and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    starts, ends, counts = arrays.find_word_spans(in_word, offsets)
    hashes, distinct_counts = arrays.distinct_per_run(
        arrays.hash_spans(data, starts, ends), counts
    )
    return arrays.lists(hashes.view(np.int32), distinct_counts)
