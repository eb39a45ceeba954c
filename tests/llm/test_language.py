"""Tests for the byte-level CNN used for language identification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_dicts
from tricktally.llm import language, queries
from tricktally.llm.language import WINDOW_BYTES, LanguageModel, fit_languages

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same characters and differ only in character order.
LANGUAGES = {
    "plain": str.lower,
    "mirrored": lambda text: text.lower()[::-1],
    "greek": lambda text: text.translate(str.maketrans("aeiou", "αειου")),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, LANGUAGES[lang](prose(5, n)), lang)
        for n, lang in enumerate(list(LANGUAGES) * 60)
    ]
    rows += [
        (900, prose(5, 900), None),
        (901, None, "textless"),
        (None, None, None),
        rows[0],
    ]
    return fit_languages(
        with_conflicting_columns(table(spark, rows, SCHEMA)), steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = LanguageModel(
        ("a", "b"),
        *(rng.normal(0, 0.5, shape) for shape in [(256, 8), (24, 5), 5, (5, 2), 2]),
    )
    windows = rng.integers(256, size=(6, WINDOW_BYTES))
    labels = rng.integers(2, size=6)
    loss, gradients = model.loss_and_gradients(windows, labels)
    for parameter, gradient in zip(model.parameters, gradients):
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert model.loss_and_gradients(windows, labels)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta


def test_classifies_unseen_texts(spark, model):
    rows = [
        (n, LANGUAGES[lang](prose(1 + n % 4, 1_000 + n)), lang)
        for n, lang in enumerate(list(LANGUAGES) * 20)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in model.predict(table(spark, rows, SCHEMA)).collect()
    )


def test_training_preserves_filter_widths(model):
    assert sorted(set(np.count_nonzero(model.filters, axis=0) // 8)) == [2, 3, 4]


def test_prediction_aggregates_over_entire_text(spark, model):
    row = model.predict(
        table(spark, [(1, prose(2_000, 1) + LANGUAGES["mirrored"](prose(6_000, 2)))])
    ).first()
    assert (row.lang_pred, row.score) == ("mirrored", pytest.approx(0.75, abs=0.03))


def test_texts_without_letters_are_undetermined(spark, model):
    for row in model.predict(make_edge_case_documents(spark)).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_df = table(spark, [], SCHEMA)
    model = fit_languages(empty_df)
    assert {
        row.lang_pred
        for row in model.predict(make_edge_case_documents(spark)).collect()
    } == {"und"}
    assert model.predict(empty_df).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )


def reference_predict_language(model: LanguageModel, text: str) -> tuple[str, float]:
    data = text.lower().encode()
    scores = np.zeros(len(model.languages))
    for start in range(0, len(data), WINDOW_BYTES):
        window = data[start : start + WINDOW_BYTES]
        padded = list(window.ljust(WINDOW_BYTES + 3, b"\xff"))
        responses = [
            model.embeddings[padded[i : i + 4]].ravel() @ model.filters
            for i in range(WINDOW_BYTES)
        ]
        hidden = np.maximum(np.max(responses, axis=0) + model.filter_bias, 0)
        exp_logits = np.exp((hidden @ model.output + model.output_bias).astype(float))
        scores += len(window) * exp_logits / exp_logits.sum()
    return model.languages[scores.argmax()], scores.max() / len(data)


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "x",
        "Ka",
        "größe 語 🙂",
        "a" * WINDOW_BYTES,
        prose(5, 0)[: WINDOW_BYTES + 1],
    ]
    texts += [prose(n, n) + LANGUAGES["mirrored"](prose(9 - n, n)) for n in range(9)]
    for row in model.predict(table(spark, list(enumerate(texts)))).collect():
        lang, score = reference_predict_language(model, row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-4))


def test_training_can_sample_every_window_of_long_text():
    text = "".join(f"window {n}".ljust(WINDOW_BYTES) for n in range(300))
    samples = language._sample_windows(
        pa.array([None, text, "12"]), pa.array([1, -2, 3]), draws=6_000
    ).to_pylist()
    assert [len(windows) // WINDOW_BYTES for windows in samples] == [0, 6_000, 0]
    assert {int(number) for number in samples[1].split()[1::2]} == set(range(300))


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    relabel_expr = "if(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang) AS lang"
    docs = queries.read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.language_id(spark, str(tmp_path)),
        collect_dicts(queries.language_id(spark, data_dir)),
    )
