"""URL filtering with rules and two character-level language models, using only DataFrame operations.

Rules label the URLs they match, and those URLs train the models: one variable-order Markov model for allowed URLs and
one for blocked URLs. Both use Witten-Bell smoothing, which favours the longest context with enough observations.
Unmatched URLs are classified by their per-character log-likelihood ratio. The n-gram counts cover every labelled URL
and stay in DataFrames throughout.

The log ratio is calibrated by cross-fitting: the labelled URLs are split into folds, and each fold is scored with the
counts from the other folds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm.documents import unused_column_name
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
# Model pair i holds out fold i. Unlabelled URLs go in an extra last fold, so their models train on all labelled URLs.
_FOLDS = 3
_MODELS = {
    f"{verdict}_{fold}": (verdict, fold)
    for verdict in VERDICTS
    for fold in range(_FOLDS + 1)
}
# Probability of a character that a model has never seen, before smoothing discounts it.
_UNSEEN_PROBABILITY = 1 / 256
# Log ratios are summed in fixed point with this resolution, so that summation order cannot change a verdict.
_LOG_UNIT = 1e-9
# Calibration adds one pseudo-observation per verdict, with a log ratio of about this magnitude towards that verdict.
_PRIOR_RATIO = 0.1


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is one of {VERDICTS}, not {self.verdict!r}"
            )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    The longest matching rule applies, with ties going to the first listed. An unmatched URL is blocked if its block
    probability exceeds ``threshold``; the probability is 0 if either model has no training examples. Matched URLs are
    scored out of fold, so their probabilities show how well the models perform. The models use character n-grams of
    the full URL, up to length ``order``, and train on deduplicated URLs. A null URL is treated as empty, and a URL
    without ``://`` has an empty host and path. Duplicate rows each get a verdict, existing output columns are
    overwritten, and empty input gives empty output.
    """
    url = F.coalesce("url", F.lit(""))
    join_key = unused_column_name(pages)
    # Each URL explodes into one row per character, so AQE must not coalesce these seemingly small partitions.
    urls = (
        pages.select(url.alias("url"))
        .distinct()
        .repartition(shuffle_partitions(pages.sparkSession), "url")
    )
    scores = _with_block_probability(
        _with_log_ratio(_build_examples(urls, rules), order)
    )
    with_rules = _apply_rules(pages, rules).drop("log_ratio", "block_probability")
    scored = lookup(
        with_rules.withColumn(join_key, url),
        scores.withColumnRenamed("url", join_key),
        join_key,
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict)).drop(
        join_key
    )


def _build_examples(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Assign each URL a unique id (``number``), a rule-based ``label`` and a ``fold``.

    ``calibrates`` is true if the other folds have examples for both models; otherwise the scores are meaningless.
    """
    columns = to_aliased_columns(
        number="monotonically_increasing_id()",
        label="verdict",
        fold=f"if(verdict IS NULL, {_FOLDS}, int(pmod(xxhash64(url), {_FOLDS})))",
    )
    examples, train_counts = checkpoint_with_metrics(
        _apply_rules(urls, rules).select("url", *columns), **_counts()
    )
    has_both_classes = [
        all(train_counts[f"{verdict}_{fold}"] for verdict in VERDICTS)
        for fold in range(_FOLDS + 1)
    ]
    return with_columns(examples, calibrates=F.lit(has_both_classes)[F.col("fold")])


def _counts() -> dict[str, str]:
    """Return SQL aggregates that count each model's training rows."""
    return {
        name: f"count_if(label = '{verdict}' AND fold != {fold})"
        for name, (verdict, fold) in _MODELS.items()
    }


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if none matches)."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = with_columns(
        pages,
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def select_first_match(values: list[str]) -> Column:
        dotted = F.concat(F.lit("."), "host")
        matches = (
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
            for rule in longest_first
        )
        return F.coalesce(*map(F.when, matches, values), F.lit(None).cast("string"))

    return with_columns(
        parsed,
        rule=select_first_match([rule.host + rule.path for rule in longest_first]),
        verdict=select_first_match([rule.verdict for rule in longest_first]),
    )


def _with_log_ratio(urls: DataFrame, order: int) -> DataFrame:
    """Add ``log_ratio``: each URL's mean per-character log-likelihood ratio of the block model to the allow model."""
    padded = F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END))
    ngrams = urls.withColumn(
        "gram",
        F.explode(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."))),
    )
    ratios = _ngram_log_ratios(
        checkpoint(ngrams.groupBy("gram").agg(*to_aliased_columns(**_counts()))), order
    )
    fold_units = F.array(*(f"units_{fold}" for fold in range(_FOLDS + 1)))[
        F.col("fold")
    ]
    scored = with_columns(
        lookup_computed(ngrams.select("number", "fold", "gram"), ratios, "gram"),
        units=fold_units,
    )
    return urls.join(
        scored.groupBy("number").agg(
            *to_aliased_columns(log_ratio=f"sum(units) * {_LOG_UNIT}D / count(*)")
        ),
        "number",
    )


def _ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the block/allow log ratio for the last character of each ``gram``, per fold, in fixed-point ``units``.

    In each model P(c | h) = (n(hc) + t(h) P(c | h[1:])) / (n(h) + t(h)), where t(h) is the number of distinct
    characters seen after context h.
    """
    suffixes = with_columns(
        counts, suffix=f"explode(transform(sequence(1, {order}), n -> right(gram, n)))"
    )
    totals = suffixes.groupBy("suffix").agg(
        *(F.sum(model).alias(model) for model in _MODELS)
    )
    # Window partitions are bounded: a context has at most one row per distinct character.
    context_window = Window.partitionBy("context")

    def smooth(model: str) -> Column:
        distinct_chars = F.count_if(F.col(model) > 0).over(context_window)
        denominator = F.sum(model).over(context_window) + distinct_chars
        discounted = F.try_divide(model, denominator)
        backoff = F.try_divide(distinct_chars, denominator)
        fields = to_aliased_columns(
            own=F.coalesce(discounted, F.lit(0.0)),
            passed_on=F.coalesce(backoff, F.lit(1.0)),
        )
        return F.struct(*fields).alias(model)

    def prob_sql(model: str) -> str:
        return f"aggregate(steps.{model}, {_UNSEEN_PROBABILITY}D, (shorter, step) -> step.own + step.passed_on * shorter)"

    terms = with_columns(totals, context="left(suffix, length(suffix) - 1)").select(
        "suffix", *map(smooth, _MODELS)
    )
    by_ngram = lookup_computed(
        suffixes.select("gram", "suffix"), terms, "suffix"
    ).groupBy("gram")
    by_ngram = by_ngram.agg(
        *to_aliased_columns(
            steps=f"sort_array(collect_list(struct(length(suffix), {', '.join(_MODELS)})))"
        )
    )
    ratios = (
        f"{prob_sql(f'{BLOCK}_{fold}')} / {prob_sql(f'{ALLOW}_{fold}')}"
        for fold in range(_FOLDS + 1)
    )
    unit_exprs = (
        f"bigint(round(ln({ratio}) / {_LOG_UNIT}D)) AS units_{fold}"
        for fold, ratio in enumerate(ratios)
    )
    return by_ngram.selectExpr("gram", *unit_exprs)


def _with_block_probability(scores: DataFrame) -> DataFrame:
    """Add ``block_probability``: the posterior given the log ratio, for Gaussians with equal priors and variance."""
    moments = {}
    for verdict, prior in ((ALLOW, -_PRIOR_RATIO), (BLOCK, _PRIOR_RATIO)):
        ratio = f"if(label = '{verdict}' AND calibrates, log_ratio, NULL)"
        sum_of_squares = f"coalesce(var_pop({ratio}), 0) * count({ratio})"
        moments[f"n_{verdict}"] = f"count_if(label = '{verdict}')"
        moments[f"mean_{verdict}"] = (
            f"(coalesce(sum({ratio}), 0) + {prior}D) / (count({ratio}) + 1)"
        )
        moments[f"variance_{verdict}"] = (
            f"({sum_of_squares} + {prior**2}D) / (count({ratio}) + 1)"
        )
    scores, metrics = checkpoint_with_metrics(scores, **moments)
    probability = F.lit(0.0)
    if metrics["n_allow"] and metrics["n_block"]:
        variance = (metrics["variance_allow"] + metrics["variance_block"]) / 2
        slope = round(
            max(metrics["mean_block"] - metrics["mean_allow"], 0) / variance, 6
        )
        midpoint = round((metrics["mean_block"] + metrics["mean_allow"]) / 2, 6)
        probability = 1 / (1 + F.exp(slope * (midpoint - F.col("log_ratio"))))
    return scores.select("url", "log_ratio", probability.alias("block_probability"))
