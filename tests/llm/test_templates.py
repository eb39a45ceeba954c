"""Tests that the Jaccard join finds every match among pages sharing a template, without quadratic work."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, words
from tests.llm.test_jaccard_join import brute_force_jaccard_classes, run_jaccard_classes
from tests.support.tables import assert_same_rows
from tricktally.llm import jaccard_join, templates

TEMPLATE = words(150, seed=0)


def page(content_words: list[str]) -> str:
    return " ".join(TEMPLATE[:100] + content_words + TEMPLATE[100:])


def make_template_variants() -> list[tuple]:
    """Build pages on both sides of each threshold: almost pure template, increasing unique content, near duplicates."""
    rng = random.Random(3)
    texts = [" ".join([*TEMPLATE, f"visit{n}"]) for n in range(40)]
    texts += [page(words(1 + n % 40, 1_000 + n)) for n in range(160)]
    texts += [
        page(
            words(45, n % 12)[: rng.randint(20, 45)]
            + words(rng.randint(0, 22), 500 + n)
        )
        for n in range(90)
    ]
    return [*enumerate(texts, 100), (None, texts[50]), *EDGE_CASE_ROWS[:7]]


def test_template_variant_classes_match_brute_force(spark, as_if_large):
    assert_same_rows(
        run_jaccard_classes(spark, make_template_variants(), block_texts=16),
        brute_force_jaccard_classes(make_template_variants()),
    )


def test_hash_collisions_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(
        templates,
        "_hash",
        lambda shingle: int.from_bytes(b"".join(shingle), "big") % 5_003,
    )
    assert_same_rows(
        run_jaccard_classes(spark, make_template_variants(), block_texts=16),
        brute_force_jaccard_classes(make_template_variants()),
    )


@pytest.mark.parametrize("pages", [1_000, 8_000])
def test_candidate_search_is_limited_to_near_duplicate_pages(spark, monkeypatch, pages):
    def spy_with_candidates(members, forest, original=jaccard_join._with_candidates):
        member_counts.append(members.count())
        return original(members, forest)

    member_counts, num_duplicates = [], pages // 10
    monkeypatch.setattr(jaccard_join, "_with_candidates", spy_with_candidates)
    rows = [(n, page(words(30, 1 + n))) for n in range(pages)]
    rows += [(pages + n, f"{text} again") for n, text in rows[:num_duplicates]]
    expected = [
        {"doc_id": n, "class_id": n % pages, "n_links": int(n % pages < num_duplicates)}
        for n, _ in rows
    ]
    assert_same_rows(run_jaccard_classes(spark, rows), expected)
    assert member_counts[0] <= 32 * 2 * num_duplicates
