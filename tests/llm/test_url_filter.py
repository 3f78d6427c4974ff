"""All URLs in these tests are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.boosting import BoostingSettings, fit_ensemble
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_features import extract_lexical_features, parse_url_parts
from tallyhouse.llm.url_filter import (
    UrlSettings,
    fit_url_model,
    classify_urls,
    weak_labels,
)
from tallyhouse.sources.tables import create_literal_table
from tests.llm.corpus import random_words, with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan, pairwise_auc, rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "HTTP://Blog.EXAMPLE.org/es/1#a?b",
    "http://example.org/ES/",
    "http://example.org/en/123.HTML?a=1&&b=%2F;c",
    "http://notexample.org/es/",
    "http://example.org:8080/es/",
    "http://org/",
    "http://ÉCOLE.com/fr/\n\N{SHIP}\N{SHIP}",
    "go?to=http://a.com/de/x://b.org/",
    "http://a.com/de/" + "x1/" * 100_000,
]


def split_url(url: str | None) -> tuple[str, str]:
    """Return the host and path of a URL using plain string operations."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def find_matching_rule(url: str | None, rules: dict = URL_RULES) -> str | None:
    host, path = split_url(url)
    suffixes = [host.split(".", n)[-1] + path for n in range(host.count(".") + 1)]
    matches = [
        rule for rule in rules if any(suffix.startswith(rule) for suffix in suffixes)
    ]
    return max(matches, key=lambda rule: (len(rule), rule.index("/")), default=None)


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate benign URLs and three kinds of blocked URLs that no single feature separates."""
    rng, urls = random.Random(seed), []
    for name in random_words(seed, count):
        kind = rng.choice(
            ["plain", "plain", "search", "generated", "suffix", "redirect"]
        )
        host = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=len(name) + 3)
        )
        host = (host if kind == "generated" else name) + (
            ".zzz" if kind == "suffix" else ".net"
        )
        depth = {"search": 1, "redirect": 5}.get(kind) or rng.randint(1, 6)
        query = (
            "?a=1&b=2&c=3&d=4"
            if kind in ("search", "redirect")
            else rng.choice(["", "?p=2"])
        )
        urls.append(
            (f"https://{host}{'/dir' * depth}{query}", kind not in ("plain", "search"))
        )
    return [(url, int(blocked != (rng.random() < 0.02))) for url, blocked in urls]


def pages(spark, urls: list):
    return create_literal_table(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_urls(1, 3000) + [
        (None, 1),
        ("http://a.net/", None),
        ("http://b.net/", 7),
    ]
    train_df = create_literal_table(spark, examples, "url string, blocked int")
    return fit_url_model(
        train_df, UrlSettings(2000, boosting=BoostingSettings(n_trees=6))
    )


def test_lexical_features_match_python_reference(spark):
    def entropy(text: str) -> float:
        return sum(
            n / len(text) * math.log2(len(text) / n) for n in Counter(text).values()
        )

    def compute_expected_features(url: str) -> list[float]:
        (host, path), query = split_url(url), url.partition("#")[0].partition("?")[2]
        return [
            *map(len, (url, host, path, query, host.split(".")[-1].split(":")[0])),
            sum(map(bool, host.split("."))),
            sum(map(bool, path.split("/"))),
            host.count("-"),
            *[
                sum(c in string.digits for c in part) / (len(part) or 1)
                for part in (url, host)
            ],
            *map(entropy, (url, host)),
            sum(map(bool, re.split("[&;]", query))),
            len(re.findall("%[0-9A-Fa-f]{2}", url)),
        ]

    urls = [*EDGE_CASE_URLS, "http://x-1-y.z9.net//a//b/"]
    parsed_df = pages(spark, urls).withColumns(parse_url_parts(col("url")))
    for url, actual in zip(
        urls, rows(parsed_df.select(*extract_lexical_features().values())), strict=True
    ):
        assert list(actual) == pytest.approx(
            compute_expected_features(url or ""), abs=1e-9
        )


def test_boosted_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (600, 3)).astype(float)
    y = (((x[:, 0] > 2) & (x[:, 1] < 4)) ^ (rng.random(600) < 0.04 * x[:, 2])).astype(
        int
    )
    settings = BoostingSettings(n_trees=3, max_depth=2, min_gain=0.0)
    margin = np.full(600, math.log((y.sum() + 0.5) / (600 - y.sum() + 0.5)))
    for _ in range(settings.n_trees):
        p, leaf = 1 / (1 + np.exp(-margin)), np.zeros(600, int)

        def compute_newton_steps(leaves: np.ndarray) -> np.ndarray:
            hessian = np.bincount(leaves, p * (1 - p)) + settings.l2
            return (np.bincount(leaves, y - p) / hessian)[leaves]

        for _ in range(settings.max_depth):
            splits = [
                2 * leaf + (column > threshold)
                for column in x.T
                for threshold in range(6)
            ]
            leaf = max(
                splits, key=lambda leaves: compute_newton_steps(leaves) @ (y - p)
            )
        margin += settings.learning_rate * compute_newton_steps(leaf)

    records = [(n, *x[n], int(y[n])) for n in range(600)]
    train_df = create_literal_table(
        spark, records, "id int, a double, b double, c double, label int"
    )
    ensemble = fit_ensemble(train_df, ["a", "b", "c"], settings)
    actual = [p for _, p in sorted(rows(train_df.select("id", ensemble.probability())))]
    assert actual == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-5)
    assert fit_ensemble(train_df.repartition(7), ["a", "b", "c"], settings) == ensemble


def test_model_has_high_auc_and_accuracy_on_holdout_set(spark, model):
    holdout_df = create_literal_table(
        spark, make_labelled_urls(2, 1500), "url string, blocked int"
    )
    scored = classify_urls(holdout_df, model, {}).collect()
    assert (
        pairwise_auc(
            [row.block_score for row in scored], [row.blocked for row in scored]
        )
        > 0.96
    )
    assert np.mean([(row.verdict == "block") == row.blocked for row in scored]) > 0.95


def test_suffix_statistics_come_from_the_bounded_sample(model):
    benign, risky = sorted(
        rows(model.suffix_statistics["domain"]), key=lambda row: row[2]
    )
    assert (benign[1] * 2000) == pytest.approx(round(benign[1] * 2000))
    assert benign[1] + risky[1] == pytest.approx(1) and benign[2] < 0 < 0.4 < risky[2]


def test_rules_override_model_on_edge_case_urls(spark, model):
    urls = EDGE_CASE_URLS + EDGE_CASE_URLS[:8]
    crawl_df = with_clashing_columns(
        pages(spark, urls), "HOST", "query", "own", "domain", "a.b"
    )
    classified_df = classify_urls(crawl_df, model, URL_RULES)
    expected = [
        (url, "mine", "mine", *split_url(url), find_matching_rule(url)) for url in urls
    ]
    assert_rows_equal(
        classified_df.select("url", "query", "`a.b`", "host", "path", "rule"), expected
    )
    assert {row[-1] for row in expected} == {None, *URL_RULES}
    for row in classified_df.collect():
        model_verdict = "block" if row.block_score > 0.5 else "allow"
        assert 0 < row.block_score < 1 and row.verdict == URL_RULES.get(
            row.rule, model_verdict
        )


def test_rule_length_ties_prefer_longer_host(spark, model):
    crawl_df = pages(spark, ["http://a.org/ab"])
    classified_df = classify_urls(
        crawl_df, model, {"org/ab": "allow", "a.org/": "block"}
    )
    assert rows(classified_df.select("rule", "verdict")) == [("a.org/", "block")]
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(crawl_df, model, {"a.org": "block"})


def test_classification_plan_has_no_shuffle_or_python_udf(spark, model):
    crawl_df = spark.range(99).selectExpr("concat('http://hot.net/', id) AS url")
    plan = get_executed_plan(classify_urls(crawl_df, model, URL_RULES))
    assert not re.search(r"Python|Arrow|UDF|RDD|\bExchange", plan)


def test_weak_labels_come_from_whole_words_and_blocking_rules(spark):
    labels = {
        "http://best-casino.org/": 1,
        "http://ads7.a.net/": 1,
        "http://a.com/de/": 1,
        "http://alphabet.roads.net/casino": 0,
        "http://a.com/fr/": 0,
        "": 0,
    }
    assert_rows_equal(
        weak_labels(pages(spark, [*labels, None]), URL_RULES), list(labels.items())
    )
    assert_rows_equal(
        weak_labels(pages(spark, [*labels]), {}, []), [(url, 0) for url in labels]
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([0], "allow"), ([0, 1], "block")]
)
def test_verdict_is_constant_without_both_classes(spark, labels, verdict):
    train_df = create_literal_table(
        spark, [("http://a.net/", n) for n in labels], "url string, blocked int"
    )
    constant_model = fit_url_model(train_df)
    assert (
        classify_urls(pages(spark, ["http://b.net/x"]), constant_model, {})
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(pages(spark, []), constant_model, URL_RULES).count() == 0


def test_rules_dataframe_and_dict_give_same_labels_and_verdicts(spark, model):
    rules_df = create_literal_table(
        spark, [*URL_RULES.items()], "rule string, verdict string"
    )
    crawl_df = with_clashing_columns(
        pages(spark, EDGE_CASE_URLS * 2), "address", "fitting", "site", "rule"
    )
    for apply_rules in (weak_labels, lambda df, rules: classify_urls(df, model, rules)):
        actual_df = apply_rules(crawl_df, rules_df)
        expected_df = apply_rules(crawl_df, URL_RULES)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, rows(expected_df))
