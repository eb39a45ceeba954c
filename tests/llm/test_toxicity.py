"""Tests for the toxicity classifier chain, evaluated on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tricktally.llm import queries, toxicity
from tricktally.llm.toxicity import fit_chain, fit_chain_from_verdicts

# Synthetic placeholders for offensive words.
RUDE = ["blorg", "snurf", "grälp"]
MENACING = ["zappo", "krunk"]
LABELS_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, rows, labels = random.Random(0), [], []
    for n in range(600):
        is_rude = rng.random() < 0.15
        is_menacing = rng.random() < 0.1
        rows.append(
            (
                n,
                " ".join(
                    [
                        prose(4, n),
                        *[rng.choice(RUDE)] * is_rude,
                        *[rng.choice(MENACING)] * is_menacing,
                    ]
                ),
            )
        )
        labels.append((n, int(is_rude), int(is_menacing), int(is_rude or is_menacing)))
    labels += [(0, None, 1, 1), (None, 1, 1, 1), labels[1]]
    docs = with_conflicting_columns(table(spark, rows))
    return fit_chain(
        docs, table(spark, labels, LABELS_SCHEMA), ["rude", "menacing", "toxic"]
    )


def test_each_category_is_detected_and_contributes_to_final_prediction(spark, chain):
    texts = [
        prose(4, 900),
        f"{prose(4, 901)} “GRÄLP”!",
        f"Zappo, {prose(4, 902)}",
        "snurf krunk",
    ]
    scored = chain.score(table(spark, list(enumerate(texts)))).collect()
    predictions = [
        (row.p_rude > 0.5, row.p_menacing > 0.5, row.toxic) for row in scored
    ]
    assert predictions == [
        (False, False, False),
        (True, False, True),
        (False, True, True),
        (True, True, True),
    ]
    assert (chain.links[-1].chain_weights > 1).all()


def test_probabilities_match_binary_bag_of_words_reference(spark, chain):
    texts = [
        "",
        "blorg blorg",
        "Snurf,ZAPPO…“grälp”",
        "blorgs un-krunk_",
        prose(9, 0),
        f"{prose(2, 1)} snurf",
    ]
    for row in chain.score(table(spark, list(enumerate(texts)))).collect():
        distinct_words = pa.array(
            sorted(set(re.findall(r"[^\W_]+", row.text.lower()))), pa.string()
        )
        hashes, probabilities = (
            toxicity._distinct_word_hashes(distinct_words).flatten().to_pylist(),
            [],
        )
        for link in chain.links:
            weights = dict(zip(link.vocabulary.tolist(), link.word_weights))
            logit = (
                link.bias
                + sum(weights.get(word, 0) for word in hashes)
                + sum(link.chain_weights * probabilities)
            )
            probabilities.append(1 / (1 + math.exp(-logit)))
        assert [row.p_rude, row.p_menacing, row.p_toxic] == pytest.approx(probabilities)


def test_long_documents_are_classified_correctly(spark, chain):
    long_text = prose(8_000, seed=7)
    docs = table(spark, [(1, long_text), (2, f"{long_text} blorg")])
    assert [row.doc_id for row in chain.drop_toxic(docs).collect()] == [1]


def test_downstream_model_trains_on_out_of_fold_predictions(spark, monkeypatch):
    def spy_fit_link(
        texts,
        upstream_probs,
        targets,
        train_mask,
        vocabulary,
        original=toxicity._fit_link,
    ):
        fits.append(
            (
                texts,
                upstream_probs,
                train_mask,
                original(texts, upstream_probs, targets, train_mask, vocabulary),
            )
        )
        return fits[-1][-1]

    fits = []
    rows = [(n, f"w{n // 10} only{n}") for n in range(400)]
    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    labels = [(n, *[int(n // 10 % 4 == 0)] * 3) for n in range(400)]
    fit_chain(
        table(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        ["rude", "toxic"],
        folds=4,
    )
    _, *fold_fits, (_, out_of_fold_probs, _, _) = fits
    assert (
        len(fold_fits) == 4
        and (sum(~train_mask for _, _, train_mask, _ in fold_fits) == 1).all()
    )
    for texts, upstream_probs, train_mask, link in fold_fits:
        assert (
            out_of_fold_probs[~train_mask, 0]
            == link.predict(texts, upstream_probs)[~train_mask]
        ).all()


def reference_discriminative_words(positive, negative):
    pos_counts, neg_counts = (
        Counter(word for words in texts for word in words)
        for texts in (positive, negative)
    )
    for word in pos_counts:
        pooled_rate = (pos_counts[word] + neg_counts[word]) / (
            len(positive) + len(negative)
        )
        class_counts = [
            (pos_counts[word], len(positive)),
            (neg_counts[word], len(negative)),
        ]
        log_likelihood_ratio = sum(
            count * math.log(count / (pooled_rate * num_docs))
            for count, num_docs in class_counts
            if count
        )
        if pos_counts[word] * len(negative) >= 5 * neg_counts[word] * len(
            positive
        ) and log_likelihood_ratio > math.log1p(len(pos_counts)):
            yield word


def test_feature_selection_matches_reference_on_training_folds(spark):
    rng, rows = random.Random(1), []
    for n in range(500):
        is_rude = rng.random() < 0.3
        words = [
            f"w{k}" for k in range(80) if rng.random() < (k / 250 if is_rude else 0.02)
        ]
        rows.append((" ".join([*words, f"only{n}"]), int(is_rude), 1))
    sample = table(spark, rows + rows[:1] * 50, "text string, rude int, always int")
    examples = toxicity._build_examples(sample, ["rude", "always"], folds=3)
    vocabularies = toxicity._select_predictive_words(
        examples, [(label_idx, fold) for label_idx in (0, 1) for fold in range(-1, 3)]
    )
    example_rows = examples.collect()
    assert (
        len(example_rows) == 500
        and len({tuple(words) for words in vocabularies.values()}) == 5
    )
    for (label_idx, fold), words in vocabularies.items():
        train_rows = [row for row in example_rows if row.fold != fold]
        docs_by_class = (
            [row.words for row in train_rows if row.truths[label_idx] == label]
            for label in (True, False)
        )
        assert words.tolist() == sorted(reference_discriminative_words(*docs_by_class))


def test_fit_collects_only_predictive_words_from_long_texts(spark, monkeypatch):
    rows = [
        (n, " ".join([*(f"w{n}x{k}" for k in range(5_000)), *RUDE[:1] * (n % 2)]))
        for n in range(80)
    ]
    docs, collected = table(spark, rows), []

    def spy_to_arrow(df, original=type(docs).toArrow):
        collected.append(original(df))
        return collected[-1]

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    chain = fit_chain(
        docs,
        table(spark, [(n, n % 2) for n in range(80)], "doc_id long, toxic int"),
        ["toxic"],
    )
    assert 0 < sum(arrow_table.nbytes for arrow_table in collected) < 10_000
    assert sorted(
        row.doc_id for row in chain.drop_toxic(docs).select("doc_id").collect()
    ) == list(range(0, 80, 2))


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, chain):
    docs = make_edge_case_documents(spark)
    assert chain.drop_toxic(docs).collect() == docs.collect()
    assert chain.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (20, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = make_edge_case_documents(spark)
    chain = fit_chain_from_verdicts(
        docs, table(spark, labels, "doc_id long, toxic int")
    )
    assert [row.toxic for row in chain.score(docs).collect()] == [False] * len(
        EDGE_CASE_ROWS
    )


def test_held_out_precision_and_recall(spark, data_root):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = fit_chain_from_verdicts(docs, labels.filter("doc_id % 4 != 0"))
    held_out = docs.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    precision, recall = (
        chain.score(held_out)
        .selectExpr(
            "avg(int(truth)) FILTER (WHERE toxic)",
            "avg(int(toxic)) FILTER (WHERE truth)",
        )
        .first()
    )
    assert precision > 0.97 and recall > 0.85
