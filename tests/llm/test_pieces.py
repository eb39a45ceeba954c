"""Tests for subword sampling: segmentation distribution, determinism and encode/decode round trips."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents, prose, table
from tests.support.tables import read_rows
from tricktally.llm import queries
from tricktally.llm.pieces import DEFAULT_MODEL, PieceModel


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(text: str, processor) -> list[tuple[int, ...]]:
    prefixes = (
        (end, processor.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
    )
    segmentations = [
        (piece, *rest)
        for end, piece in prefixes
        if piece
        for rest in enumerate_segmentations(text[end:], processor)
    ]
    return segmentations if text else [()]


@pytest.mark.parametrize("alpha", [0, 0.15])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, model, library, alpha
):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'the für' AS text")
    sample_counts = Counter(
        tuple(row.piece_ids) for row in model.encode(docs, alpha).collect()
    )
    candidates = enumerate_segmentations("▁the▁für", library)
    weights = [
        math.exp(alpha * model.log_probabilities[list(candidate)].sum())
        for candidate in candidates
    ]
    assert set(sample_counts) <= set(candidates) and len(candidates) > 30
    for candidate, weight in zip(candidates, weights):
        expected = 20_000 * weight / sum(weights)
        assert abs(sample_counts[candidate] - expected) < 5 * math.sqrt(expected) + 1


def test_large_alpha_selects_most_likely_segmentation(spark, model, library):
    best = max(
        enumerate_segmentations("▁thereing", library),
        key=lambda ids: model.log_probabilities[list(ids)].sum(),
    )
    assert (
        tuple(
            model.encode(table(spark, [(1, "thereing")]), alpha=1_000).first().piece_ids
        )
        == best
    )


def test_encoding_depends_on_key_and_seed_not_batching(spark, model):
    rows = [(n, prose(5, n % 20)) for n in range(60)]

    def collect_piece_ids(docs, seed=0):
        return {
            row.doc_id: row.piece_ids for row in model.encode(docs, seed=seed).collect()
        }

    baseline = collect_piece_ids(table(spark, rows).coalesce(1))
    assert baseline == collect_piece_ids(table(spark, rows[::-1]).repartition(7))
    assert (
        baseline[0] != baseline[20]
        and baseline[0] != collect_piece_ids(table(spark, rows), seed=1)[0]
    )


def test_round_trip_preserves_edge_case_rows(spark, model):
    encoded = model.encode(make_edge_case_documents(spark))
    assert [row.text for row in model.decode(encoded.drop("text")).collect()] == [
        text for _, text in EDGE_CASE_ROWS
    ]
    rows = encoded.collect()
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in rows
    )
    assert [row.piece_ids for row in rows[:2]] == [None, []]
    assert model.decode(model.encode(table(spark, []))).count() == 0


def test_round_trip_preserves_unicode_and_special_tokens(spark, model):
    texts = [
        "".join(map(chr, range(start, start + 0x800)))
        for start in (*range(0, 0xD800, 0x800), 0x1F000)
    ]
    texts += [" ", "  a  ", "▁", " ▁ ", "<s> </s> <unk> <0x41>", " " * 100]
    decoded = model.decode(
        model.encode(table(spark, list(enumerate(texts))), alpha=0).drop("text")
    )
    assert [row.text for row in decoded.collect()] == texts


def make_unspaced_texts(length: int) -> list[str]:
    rng = random.Random(0)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(length))
    return [ideographs, base64.b64encode(rng.randbytes(length)).decode()]


def test_splitting_lattice_into_words_does_not_change_samples(spark, model):
    docs = table(
        spark,
        list(
            enumerate(
                [
                    prose(5, seed=1),
                    "a  b,\n\n    (größe) ====",
                    *make_unspaced_texts(200),
                ]
            )
        ),
    )
    unsplit_model = replace(model, apart=np.zeros_like(model.apart))
    assert model.encode(docs).collect() == unsplit_model.encode(docs).collect()


def test_long_unspaced_texts_split_into_short_words(spark, model):
    texts = make_unspaced_texts(500_000)
    for data in (np.frombuffer(text.encode(), np.uint8).astype(int) for text in texts):
        assert (
            np.diff(np.flatnonzero(model.apart[256 * data[:-1] + data[1:]])).max() < 100
        )
    assert model.encode(table(spark, list(enumerate(texts)))).filter(
        "lossless"
    ).count() == len(texts)


@pytest.mark.parametrize("alpha", [0, 0.5, 40])
def test_long_word_sampling_is_independent_of_shared_step_limit(
    model, monkeypatch, alpha
):
    def sample_pieces(shared_steps: int) -> list:
        monkeypatch.setattr("tricktally.llm.pieces._SHARED_STEPS", shared_steps)
        return [
            array.tolist()
            for array in model._sample(
                texts, np.arange(len(texts), dtype=np.uint64), alpha
            )
        ]

    raw_texts = [
        "-" * 900,
        "-" * 900,
        "",
        f"a{' ' * 700}b",
        "ha" * 400,
        "─" * 300,
        prose(3, seed=1),
    ]
    texts = pa.array(raw_texts, pa.large_string())
    monkeypatch.setattr("tricktally.llm.pieces._STRETCH_BYTES", 250)
    assert sample_pieces(10_000) == sample_pieces(128) == sample_pieces(1)


def test_round_trip_preserves_long_character_runs(spark, model):
    texts = ["-" * 100_000, " " * 100_000]
    encoded = model.encode(table(spark, list(enumerate(texts))))
    assert [row.text for row in model.decode(encoded.drop("text")).collect()] == texts


def test_decode_handles_control_and_invalid_ids(spark, model, library):
    ids = [
        library.bos_id(),
        *library.encode("so"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    assert (
        model.decode(table(spark, [(ids,)], "piece_ids array<int>")).first().text
        == "so\ufffd"
    )


def test_sentencepiece_library_decodes_query_output(spark, sample_dir, library):
    decoded = {
        row.doc_id: library.decode(row.piece_ids)
        for row in queries.sentencepiece(spark, sample_dir).collect()
    }
    assert decoded == {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        PieceModel.load()
