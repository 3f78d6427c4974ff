"""Write one-hot indicator columns and wide crosstabs for factor levels discovered at runtime.

The output directory contains `indicators` (the input with its 0/1 columns), `<factor>_counts`,
`<factor>_percentages`, and `levels`, which maps each generated column to its factor level.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, explode, lit, struct

from tallyhouse.functions.values import named
from tallyhouse.operators.crosstabs import crosstab, row_percentages
from tallyhouse.operators.encoding import (
    make_level_column_names,
    one_hot,
    get_sorted_levels,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import publish, read_published

_LEVELS_SCHEMA = (
    "factor string, level string, crosstab_column string, indicator_column string"
)
_INDICATOR_COUNT_TYPE = "struct<n_flagged: bigint, indicator_column: string>"


def write_level_tables(
    df: DataFrame, factors: Sequence[str], group_columns: Sequence[str], output_dir: str
) -> None:
    """One-hot encode `factors`, cross-tabulate each by `group_columns`, and publish the results.

    A factor's first level is the reference level: it has no indicator, since the others imply it.
    """
    spark = df.sparkSession
    encoded_df = df
    level_mappings = []
    levels_by_factor = {factor: get_sorted_levels(df, factor) for factor in factors}
    for factor, levels in levels_by_factor.items():
        indicator_columns = [
            None,
            *make_level_column_names(levels, f"{factor}_", encoded_df.columns)[1:],
        ]
        level_columns = zip(
            levels,
            make_level_column_names(levels, taken=group_columns),
            indicator_columns,
        )
        level_mappings += [
            (factor, str(level), column, indicator)
            for level, column, indicator in level_columns
        ]
        encoded_df = one_hot(encoded_df, factor, factor, levels)
    indicators_df = publish(encoded_df, f"{output_dir}/indicators")

    def write_crosstabs(factor: str) -> None:
        crosstab_df = crosstab(
            indicators_df, group_columns, factor, levels_by_factor[factor]
        )
        counts_df = publish(crosstab_df, f"{output_dir}/{factor}_counts")
        publish(
            row_percentages(counts_df, group_columns),
            f"{output_dir}/{factor}_percentages",
        )

    run_concurrently(spark, write_crosstabs, factors)
    publish(
        create_literal_table(spark, level_mappings, _LEVELS_SCHEMA),
        f"{output_dir}/levels",
    )


def read_level_tables(
    spark: SparkSession,
    factors: Sequence[str],
    group_columns: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Read the published tables in long format, with one row per factor, group and `level`.

    `n` and `pct` come from the crosstabs, and `n_flagged` is the sum of the `indicator_column`.
    """

    def read_output(name: str) -> DataFrame:
        return read_published(spark, f"{output_dir}/{name}")

    # The level mapping is small enough to collect: one row per generated column.
    level_mappings = read_output("levels").collect()
    indicators_df = read_output("indicators")
    group_exprs = [*map(named, group_columns)]
    join_keys = [*group_columns, "level"]

    def unpivot_factor(factor: str) -> DataFrame:
        factor_mappings = [row for row in level_mappings if row.factor == factor]
        level_columns = {
            row.level: named(row.crosstab_column) for row in factor_mappings
        }
        counts_df = read_output(f"{factor}_counts").select(
            *group_exprs, _unpivot_levels(level_columns, "n", "bigint")
        )
        pct_df = read_output(f"{factor}_percentages").select(
            *group_exprs, _unpivot_levels(level_columns, "pct", "double")
        )

        indicator_columns = {
            row.level: row.indicator_column
            for row in factor_mappings
            if row.indicator_column
        }
        sum_exprs = {
            level: struct(F.sum(named(name)), lit(name))
            for level, name in indicator_columns.items()
        }
        sums_df = indicators_df.groupBy(*group_exprs).agg(
            count("*"), _unpivot_levels(sum_exprs, "flags", _INDICATOR_COUNT_TYPE)
        )
        joined_df = counts_df.join(pct_df, join_keys).join(sums_df, join_keys, "left")
        return joined_df.select(
            lit(factor).alias("factor"), *group_exprs, "level", "n", "pct", "flags.*"
        )

    return reduce(DataFrame.union, map(unpivot_factor, factors))


def _unpivot_levels(
    level_values: Mapping[str, Column], value_column: str, data_type: str
) -> Column:
    """Explode `level_values` into one row per `level`, with its value in `value_column`."""
    map_args = [
        expr for level, value in level_values.items() for expr in (lit(level), value)
    ]
    return explode(create_map(*map_args).cast(f"map<string, {data_type}>")).alias(
        "level", value_column
    )
