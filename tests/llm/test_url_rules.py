"""Tests for matching URLs against a rules table. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.url_features import parse_url_parts
from tallyhouse.llm.url_rules import ALLOW, BLOCK, with_matching_rule
from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS
from tallyhouse.sources.tables import create_literal_table
from tests.llm.test_url_filter import EDGE_CASE_URLS, pages, find_matching_rule
from tests.support import assert_rows_equal, get_executed_plan


def match_urls_to_rules(spark, urls: list, rules: list[tuple]):
    urls_df = pages(spark, urls).select(col("url").alias("given"))
    rules_df = create_literal_table(spark, rules, "rule string, verdict string")
    matched_df = with_matching_rule(
        urls_df.withColumns(parse_url_parts(col("given"))), rules_df
    )
    return matched_df.select("given", "fitting.rule", "fitting.verdict")


def test_salted_rule_join_matches_brute_force_with_hot_url(spark, as_if_large):
    rng = random.Random(5)

    def make_host_path(max_labels: int, max_chars: int) -> str:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "c"], k=rng.randint(1, max_labels))
        )
        return (
            f"{host}/{''.join(rng.choices('x/\N{SHIP}', k=rng.randint(0, max_chars)))}"
        )

    rules = {make_host_path(3, 4): rng.choice([ALLOW, BLOCK]) for _ in range(120)}
    urls = [f"http://{make_host_path(5, 6)}" for _ in range(1500)] + EDGE_CASE_URLS
    urls += [f"http://www.{next(iter(rules))}"] * (HOT_KEY_MIN_ROWS + 1)
    rule_by_url = {url: find_matching_rule(url, rules) for url in set(urls)}
    assert len(set(rule_by_url.values())) > 30

    actual_df = match_urls_to_rules(spark, urls, [*rules.items()])
    assert_rows_equal(
        actual_df,
        [(url, rule_by_url[url], rules.get(rule_by_url[url])) for url in urls],
    )
    plan = get_executed_plan(actual_df)
    assert "_salt" in plan and not any(
        node in plan for node in ("Broadcast", "Python", "Arrow")
    )


def test_rule_length_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [("a.org/", ALLOW), ("org/xy", BLOCK), ("net/", ALLOW), ("net/", BLOCK)]
    expected = [("x://a.org/xyz", "a.org/", ALLOW), ("x://a.net/", "net/", BLOCK)]
    assert_rows_equal(
        match_urls_to_rules(spark, [row[0] for row in expected], rules), expected
    )


def test_empty_rules_or_pages_produce_no_matches(spark):
    assert_rows_equal(
        match_urls_to_rules(spark, ["x://org/"], []), [("x://org/", None, None)]
    )
    assert_rows_equal(match_urls_to_rules(spark, [], [("org/", BLOCK)]), [])


@pytest.mark.parametrize(
    "rule",
    [("org", BLOCK), ("/x", BLOCK), ("Org/", BLOCK), (None, BLOCK), ("org/", None)],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="lower-case host/path"):
        match_urls_to_rules(spark, [], [("net/", ALLOW), rule])
