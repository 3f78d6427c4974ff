"""URL rule matching that scales from a few rules to millions.

A rule is a pattern like `example.org/forum/`. It matches URLs on that host or any subdomain whose
path starts with the rule's path. The longest rule wins, with ties broken by the longer host.

A mapping of rules compiles to a single expression. A DataFrame of rules uses only equi-joins: each
host is joined to the rule path lengths of its parent domains, and only path prefixes of those
lengths are looked up. This avoids a Cartesian product of a site's rules and pages.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    instr,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    sequence,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

# A mapping from rule to verdict, or a DataFrame with `rule` and `verdict` columns.
type Rules = Mapping[str, str] | DataFrame

_MALFORMED_RULE_MESSAGE = "Expected a lower-case host/path to allow or block, not {!r}"


def with_matching_rule(parsed_df: DataFrame, rules: Rules) -> DataFrame:
    """Add `fitting`, a struct of the `rule` and `verdict` matching `host` and `path`, or null.

    Raises `ValueError` for a malformed or null rule or verdict. If duplicate rules conflict, block
    wins. With a DataFrame of rules, `parsed_df` is shuffled only if there are too many matched
    addresses to broadcast, in which case skewed addresses are salted.
    """
    if isinstance(rules, Mapping):
        return parsed_df.withColumn("fitting", _first_matching_rule(rules))
    addresses_df = parsed_df.withColumn("address", concat("host", "path"))
    matches_df = _match_rules(
        addresses_df.select("host", "path", "address"), _validate_rules(rules)
    )
    return join_lookups(addresses_df, {"address": matches_df}, "left").drop("address")


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        host, slash, path = rule.partition("/")
        if (
            not (host and slash)
            or host != host.lower()
            or rules[rule] not in (ALLOW, BLOCK)
        ):
            raise ValueError(_MALFORMED_RULE_MESSAGE.format(rule))
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        decision = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(
            when(host_matches & col("path").startswith(slash + path), decision)
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _validate_rules(rules_df: DataFrame) -> DataFrame:
    """Validate, deduplicate and stage the rules, adding each rule's host as `site`."""
    parsed_df = rules_df.select(
        "rule", "verdict", substring_index("rule", "/", 1).alias("site")
    )
    site, verdict = col("site"), col("verdict")
    is_valid = (
        (instr("rule", "/") > 1) & (site == lower(site)) & verdict.isin(ALLOW, BLOCK)
    )
    if malformed := parsed_df.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(_MALFORMED_RULE_MESSAGE.format(malformed.rule))
    strictest_verdict = when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW)
    return stage(
        parsed_df.groupBy("rule", "site").agg(strictest_verdict.alias("verdict"))
    )


def _match_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per matched `address`, with its best matching rule in `fitting`."""
    prefix_lengths_df = _get_prefix_lengths(
        addresses_df.select("host").distinct(), rules_df
    )
    candidates_df = join_lookups(
        addresses_df, {"host": prefix_lengths_df.select("host")}
    ).distinct()
    prefixes_df = (
        join_lookups(stage(candidates_df), {"host": prefix_lengths_df})
        .select("address", "path", inline("cuts"))
        .filter(col("n_chars") <= length("path"))
        .select("address", concat("site", left("path", "n_chars")).alias("rule"))
    )
    precedence = struct(length("rule"), length("site"))
    best_match = max_by(struct("rule", "verdict"), precedence).alias("fitting")
    return stage(
        join_lookups(prefixes_df, {"rule": rules_df}).groupBy("address").agg(best_match)
    )


def _get_prefix_lengths(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each `host` under a listed site, with its (`site`, `n_chars`) path lengths in `cuts`.

    The number of entries per site is bounded by its longest rule's length, not by its rule count.
    """
    n_chars = (length("rule") - length("site")).alias("n_chars")
    sites_df = stage(
        rules_df.groupBy("site").agg(collect_set(struct("site", n_chars)).alias("cuts"))
    )
    # No site has more labels than this, so longer host suffixes need no lookup.
    max_depth = sites_df.agg(F.max(_count_host_labels("site"))).first()[0] or 1
    depth = explode(sequence(lit(1), least(_count_host_labels("host"), lit(max_depth))))
    host_suffix = expr("substring_index(host, '.', -depth)").alias("site")
    parents_df = (
        stage(hosts_df).select("host", depth.alias("depth")).select("host", host_suffix)
    )
    prefix_lengths = flatten(collect_list("cuts")).alias("cuts")
    return stage(
        join_lookups(parents_df, {"site": sites_df}).groupBy("host").agg(prefix_lengths)
    )


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))
