"""Tests for URL rules (hand-written cases) and language models (in-memory reference). All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import NormalDist, fmean, pvariance

import pytest

from tests.llm.corpus import table, with_conflicting_columns, words
from tests.support.tables import get_physical_plan, settings
from tricktally.llm import queries
from tricktally.llm.urls import ALLOW, BLOCK, Rule, classify_urls

RULES = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]


def pages(spark, urls: list):
    return with_conflicting_columns(
        table(spark, list(enumerate(urls)), "page_id long, url string")
    )


def mean_log_likelihood(url: str, examples: list[str]) -> float:
    def extract_ngrams(text: str):
        padded = f"\x02\x02\x02{text}\x03"
        return [
            ([padded[i - n : i] for n in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    log_likelihood = 0
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_parses_host_and_path_and_matches_rules(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "x://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?to=/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://Ä.org/fr/\n🙂://b.net/": ("Ä.org", "/fr/\n🙂://b.net/", "org/fr/"),
        "http://a.test/" + "long/" * 20_000: ("a.test", "/" + "long/" * 20_000, None),
        "example.com/de/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = classify_urls(pages(spark, list(expected) * 2), queries.URL_RULES).collect()
    assert Counter(
        (row.url, (row.host, row.path, row.rule)) for row in rows
    ) == Counter(list(expected.items()) * 2)
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES}
    assert all(
        row.verdict in verdicts.get(row.rule, {ALLOW, BLOCK}) and row.key == "mine"
        for row in rows
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_log_ratios_match_reference_and_classify_unmatched_urls(spark, broadcast_limit):
    def make_urls(host: str, topic: str, start_seed: int) -> list[str]:
        return [
            f"https://{host}/{topic}/{'-'.join(words(2, n))}"
            for n in range(start_seed, start_seed + 30)
        ]

    urls = make_urls("good.test", "lexicon/äö🙂", 0) + make_urls(
        "bad.test", "win-cash-77", 30
    )
    urls += make_urls("other.test", "lexicon/äö🙂", 60) + make_urls(
        "other.test", "win-cash-77", 90
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        rows = (
            classify_urls(pages(spark, urls), RULES)
            .selectExpr("*", "pmod(xxhash64(url), 3) AS fold")
            .collect()
        )
    by_rule = [[row for row in rows if row.rule == f"{rule.host}/"] for rule in RULES]
    for row in rows:
        allow_urls, block_urls = (
            [
                example.url
                for example in examples
                if not row.rule or example.fold != row.fold
            ]
            for examples in by_rule
        )
        expected = mean_log_likelihood(row.url, block_urls) - mean_log_likelihood(
            row.url, allow_urls
        )
        assert row.log_ratio == pytest.approx(expected, abs=1e-8)
        assert row.verdict == (BLOCK if "cash" in row.url else ALLOW)


@pytest.mark.parametrize("ruled", [12, 150])
def test_probabilities_are_calibrated_on_held_out_scores(spark, ruled):
    # The rules differ in one letter, so the two classes overlap and no probability is near 0 or 1.
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "e.test")]
    urls = [
        f"x://{'aeo'[n % 3]}.test/{'-'.join(words(6, n))}" for n in range(3 * ruled)
    ]
    rows = classify_urls(pages(spark, urls), rules).collect()
    allow_ratios, block_ratios = (
        [row.log_ratio for row in rows if row.host == rule.host] for rule in rules
    )
    pooled_std = math.sqrt(
        fmean(
            (pvariance(ratios) * ruled + 0.1**2) / (ruled + 1)
            for ratios in (allow_ratios, block_ratios)
        )
    )
    allow_dist = NormalDist(fmean([*allow_ratios, -0.1]), pooled_std)
    block_dist = NormalDist(fmean([*block_ratios, 0.1]), pooled_std)
    for row in rows:
        expected = 1 / (
            1 + allow_dist.pdf(row.log_ratio) / block_dist.pdf(row.log_ratio)
        )
        assert row.block_probability == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [
        ([], []),
        (["a://bad.test/x", "a://bad.tests/x"], [BLOCK, ALLOW]),
        (
            [
                "a://bad.test/x",
                "a://bad.tests/x",
                "a://good.test/y",
                "a://good.tests/y",
            ],
            [BLOCK, BLOCK, ALLOW, ALLOW],
        ),
    ],
)
def test_handles_few_training_examples(spark, urls, verdicts):
    assert [
        row.verdict
        for row in classify_urls(pages(spark, urls), RULES).orderBy("page_id").collect()
    ] == verdicts


def test_held_out_predictions_match_rules_without_python_udfs(spark, sample_dir):
    classified = queries.url_filter(spark, sample_dir)
    true_class_prob = "if(verdict = 'block', block_probability, 1 - block_probability)"
    metrics = [
        f"avg(int({true_class_prob} > 0.5))",
        f"avg(-ln(greatest({true_class_prob}, 1e-15)))",
    ]
    accuracy, log_loss = (
        classified.where("rule IS NOT NULL").selectExpr(*metrics).first()
    )
    assert accuracy > 0.9 and log_loss < 0.25
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(classified)
    )
