"""Application form configuration."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.schemas import CREDIT_FEATURES


class ApplicationForm(NamedTuple):
    """Inclusive bounds and default value for each feature on the application form."""

    bounds: dict[str, tuple[float, float]]
    defaults: dict[str, float]

    @classmethod
    def from_table(cls, form_fields: DataFrame) -> Self:
        """Load the configuration from a table with at most one row per known feature."""
        fields = form_fields.filter(col("feature").isin(*CREDIT_FEATURES)).collect()
        return cls(
            bounds={
                field.feature: (field.min_value, field.max_value) for field in fields
            },
            defaults={field.feature: field.default_value for field in fields},
        )
