"""Tests for the line-level conditional random field (CRF) quality model."""

from __future__ import annotations

import math
import string
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, collect_dicts
from tricktally.llm import quality, queries
from tricktally.llm.quality import fit_quality, line_marginals


def junk(lines: int, seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "\n".join(
        "!! ".join(words(12, seed + line)).upper() for line in range(lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(1 + n % 7, n) if n % 4 else f"{junk(3 + n % 5, n)}\n{prose(1, n)}")
        for n in range(200)
    ]
    labels = table(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)] + [(0, None)],
        "doc_id long, quality int",
    )
    return fit_quality(with_conflicting_columns(table(spark, rows)), labels)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    counts = np.array([1, 6, 3])
    emissions = rng.normal(0, 2, counts.sum())
    transitions = rng.normal(0, 2, (2, 2))
    expected = []
    for chain in np.split(emissions, np.cumsum(counts)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            labellings @ chain
            + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    assert line_marginals(emissions, transitions, counts) == pytest.approx(expected)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = "\n".join([prose(3, 500), junk(3, 501), prose(2, 502)])
    row = model.score(table(spark, [(1, text)])).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 3 + [False] * 3 + [
        True
    ] * 2
    lengths = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert row.good_share == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scoring_does_not_truncate_long_texts(spark, model):
    docs = table(
        spark, [(1, prose(3_000, 9)), (2, f"{prose(1_000, 9)}\n{junk(7_000, 9)}")]
    )
    assert [row.predicted for row in model.score(docs).collect()] == [1, 0]


def test_scores_edge_case_rows(spark, model):
    rows = model.score(make_edge_case_documents(spark)).collect()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.key == "mine"
        for row in rows
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert len({row.score for row in rows if row.doc_id == 20}) == 1
    assert model.score(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(20, 0), (0, 0)], 0), ([(20, 1), (1, 1)], 1)]
)
def test_fit_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs = make_edge_case_documents(spark)
    model = fit_quality(docs, table(spark, labels, "doc_id long, quality int"))
    assert model.score(docs.filter("doc_id = 20")).first().predicted == predicted


def test_held_out_accuracy(spark, sample_dir):
    scored = queries.quality(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    by_label = scored.filter("held_out").groupBy("quality").avg("predicted")
    assert dict(by_label.collect()) == pytest.approx({0: 0, 1: 1}, abs=0.1)


@pytest.mark.parametrize(
    "stickiness", [0.5, 30.0], ids=["forgetful", "never_forgetting"]
)
def test_chunked_marginals_match_unchunked_forward_backward(stickiness):
    def run_forward(scores: np.ndarray, potentials: np.ndarray) -> np.ndarray:
        beliefs = [np.array([1, np.exp(scores[0])])]
        for score in scores[1:]:
            beliefs.append(
                beliefs[-1] / beliefs[-1].sum() @ potentials * [1, np.exp(score)]
            )
        return np.diff(np.log(beliefs))[:, 0]

    counts = np.array([1_500, 1, 256, 257])
    transitions = np.array([[stickiness, -0.3], [0.2, stickiness]])
    emissions = np.random.default_rng(0).normal(0, 0.2, counts.sum())
    potentials = np.exp(transitions)
    chains = np.split(emissions, counts.cumsum()[:-1])
    logits = np.concatenate(
        [
            run_forward(chain, potentials)
            + run_forward(chain[::-1], potentials.T)[::-1]
            - chain
            for chain in chains
        ]
    )
    assert line_marginals(emissions, transitions, counts) == pytest.approx(
        1 / (1 + np.exp(-logits)), abs=1e-10
    )


def test_scoring_uses_same_features_as_training():
    rng = np.random.default_rng(0)
    counts = np.array([1, 4, 2, 1])
    features = rng.normal(size=(8, 5))
    weights = rng.normal(size=18)
    expected = quality._context_features(features, counts) @ weights
    assert quality._emissions(features, weights, counts) == pytest.approx(expected)


def reference_features(line: bytes, lines: list[bytes]) -> list[float]:
    symbols = "".join(char for char in string.punctuation if char not in ".?,;:!")
    char_classes = (
        string.whitespace,
        string.ascii_uppercase,
        string.digits,
        ".?",
        ",;:",
        "!",
        symbols,
    )
    tokens = line.split()
    inv_token_count = 1 / max(len(line.split()), 1)
    return [
        *(
            math.sqrt(sum(byte in chars.encode() for byte in line) / max(len(line), 1))
            for chars in char_classes
        ),
        not line,
        math.log1p(len(tokens)),
        math.log1p(len(b"".join(tokens)) * inv_token_count),
        sum(len(token) <= 3 for token in tokens) * inv_token_count,
        sum(token == next_token for token, next_token in pairwise(tokens))
        * inv_token_count,
        (len(tokens) - len(set(tokens))) * inv_token_count,
        bool(line) and lines.count(line) > 1,
        line[:1].isupper(),
        line.endswith((b".", b"?")),
    ]


def brute_force_quality_score(model: quality.QualityModel, text: str) -> float:
    lines = [line.strip() for line in text.encode().split(b"\n")]
    features = [
        (np.array(reference_features(line, lines)) - model.centre) / model.scale
        for line in lines
    ]
    padded = [0 * features[0], *features, 0 * features[0]]
    rows = [
        [*line, *padded[n], *padded[n + 2], n == 0, n == len(features) - 1, 1]
        for n, line in enumerate(features)
    ]
    emissions = np.array(rows) @ model.weights
    labellings = np.array(list(product([0, 1], repeat=len(lines))))
    weights = np.exp(
        labellings @ emissions
        + model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
    )
    good_share = np.average(
        weights @ labellings / weights.sum(),
        weights=[len(b"".join(line.split())) for line in lines],
    )
    return 1 / (1 + math.exp(-model.calibration @ [good_share, 1]))


def test_scores_match_brute_force_reference(spark, model):
    texts = [
        "x",
        "Größe 12, 語?\n\n  go go go; (a) \r\nGröße 12, 語?",
        "Ka lo!\tmi: NU.\nka\nka",
    ]
    texts += [f"{prose(n, n)}\n{junk(5 - n, n)}" for n in range(6)]
    for row in model.score(table(spark, list(enumerate(texts)))).collect():
        assert row.score == pytest.approx(brute_force_quality_score(model, row.text))


def test_gradient_matches_finite_differences_for_short_and_long_chains():
    rng = np.random.default_rng(0)
    counts = np.array([1, 25_000, 3])
    chains = quality._ChainBatch(
        rng.normal(size=(counts.sum(), 2)), counts, np.array([True, False, False])
    )
    parameters = rng.normal(size=13)
    delta = rng.normal(0, 1e-6, 13)
    line_model = rng.normal(size=3)
    lower, middle, upper = (
        quality._crf_loss(chains, parameters + n * delta, line_model)
        for n in (-1, 0, 1)
    )
    assert (upper[0] - lower[0]) / 2 == pytest.approx(middle[1] @ delta, rel=1e-5)


def test_fit_does_not_collect_long_texts_to_driver(spark):
    rows = [(n, f"{(prose if n % 2 else junk)(20, n)}\n" * 500) for n in range(8)]
    docs = table(spark, rows)
    labels = table(spark, [(n, n % 2) for n, _ in rows], "doc_id long, quality int")
    tracemalloc.start()
    model = fit_quality(docs, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # The features of these 80,000 lines alone take 10 MB.
    assert peak_bytes < 5 << 20
    assert [
        row.predicted for row in model.score(docs).select("predicted").collect()
    ] == [0, 1] * 4


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flip_label_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality) AS quality"
    )
    for name, columns in (
        ("documents", ["doc_id", "text"]),
        ("labels", ["doc_id", flip_label_expr]),
    ):
        queries.read_table(spark, data_dir, name).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(
        queries.quality(spark, str(tmp_path)),
        collect_dicts(queries.quality(spark, data_dir)),
    )
