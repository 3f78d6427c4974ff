"""Median imputation and log transform, fitted once and shared by training and scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, log1p

from tallyhouse.functions.values import quoted
from tallyhouse.operators.quantiles import QuantileNeighbours, find_quantile_neighbours


class Medians(NamedTuple):
    """Medians of a feature's raw and log-transformed values; None if it has no valid values."""

    plain: float | None = None
    logged: float | None = None


def nullify_invalid(name: str) -> Column:
    """Replace values with null where ln(1 + x) is not finite, such as negative sentinel values."""
    value = quoted(name)
    return expr(f"if({value} > -1 AND {value} < double('inf'), {value}, NULL)")


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, Medians]:
    """Compute the exact medians of each feature's valid values.

    The log transform is monotonic, so the same two middle values give both medians.
    """
    cleaned_df = df.select(*[nullify_invalid(name).alias(name) for name in features])
    medians = dict.fromkeys(features, Medians())
    for name, (neighbours,) in find_quantile_neighbours(
        cleaned_df, features, [0.5]
    ).items():
        log_neighbours = QuantileNeighbours(
            math.log1p(neighbours.lower),
            math.log1p(neighbours.upper),
            neighbours.fraction,
        )
        medians[name] = Medians(neighbours.interpolate(), log_neighbours.interpolate())
    return medians


@dataclass(frozen=True)
class Preparation:
    """Imputes and log-transforms features. `fills` holds the imputation values in model order.

    By default imputation runs before the log transform. With `log_first` it runs afterwards,
    and `fills` holds log-scale medians. Outliers are neither removed nor clipped.
    """

    fills: dict[str, float]
    log_first: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], log_first: bool = False
    ) -> Self:
        """Fit the medians on `df`; a feature with no valid values is imputed with 0."""
        fill_values = {
            name: (medians.logged if log_first else medians.plain) or 0.0
            for name, medians in fit_medians(df, features).items()
        }
        return cls(fill_values, log_first)

    @property
    def features(self) -> list[str]:
        """The feature names in model order."""
        return list(self.fills)

    @cached_property
    def columns(self) -> list[Column]:
        """The preprocessed feature columns in model order. Their values are always finite."""
        return [self._prepared(name).alias(name) for name in self.fills]

    def _prepared(self, name: str) -> Column:
        value = nullify_invalid(name)
        fill_value = lit(self.fills[name])
        if self.log_first:
            return coalesce(log1p(value), fill_value)
        return log1p(coalesce(value, fill_value))
