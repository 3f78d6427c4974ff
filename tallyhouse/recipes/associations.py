"""Correlations, crosstabs, chi-square tests and distributions on marketplace and credit tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, desc

from tallyhouse.credit.applications import (
    get_labelled_applications,
    nullify_invalid_values,
)
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.credit.sql import LABELLED_APPLICATIONS
from tallyhouse.marketplace.sql import AMOUNT
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators import correlation, crosstabs, distributions, sql
from tallyhouse.operators.independence import chi_square
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import read_table

_LINE_NUMERIC_COLUMNS = ["order_item_id", "price", "freight_value"]
_DELINQUENCY_COLUMNS = ["max_delq_ever", "max_delq_2_public_rec_last_12m"]
_HISTORY_BANDS = {"0-5 years": 60, "5-15 years": 180, "over 15 years": math.inf}
_REPAYMENT_RATE = f"""
    count(*) AS n, sum(label)::BIGINT AS n_positive, avg(label) AS rate,
    {sql.rounded_percent("sum(label)", "count(*)")} AS rate_pct
"""


def line_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between order line number, price and freight."""
    lines = read_table(spark, data_dir, "shop_order_items")
    return correlation.correlation_matrix(lines, _LINE_NUMERIC_COLUMNS)


LINE_CORRELATIONS = sql.correlations_sql("shop_order_items", _LINE_NUMERIC_COLUMNS)


def repayment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank credit features by correlation with the repayment label."""
    return correlation.target_correlations(
        _read_labelled_applications(spark, data_dir), CREDIT_FEATURES, "label"
    )


REPAYMENT_CORRELATIONS = f"""
    SELECT column_a AS column_name, n, r
    FROM ({sql.correlations_sql(LABELLED_APPLICATIONS, [*CREDIT_FEATURES, "label"])})
    WHERE column_b = 'label' AND column_a <> 'label'
"""


def payment_types_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by payment type and sequence number within the order."""
    payments = read_table(spark, data_dir, "shop_payments")
    return crosstabs.two_way_counts(payments, ["payment_sequential"], "payment_type")


PAYMENT_TYPES_BY_POSITION = """
    SELECT payment_sequential, payment_type, count(*) AS n
    FROM shop_payments WHERE payment_type IS NOT NULL GROUP BY ALL
"""


def repayment_by_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repayment rate by number of recent credit inquiries, highest rate first."""
    rates = crosstabs.target_rate(
        _read_labelled_applications(spark, data_dir), ["num_inq_last_6m"], "label"
    )
    return rates.orderBy(desc("rate"), "num_inq_last_6m")


REPAYMENT_BY_INQUIRIES = f"""
    SELECT num_inq_last_6m, {_REPAYMENT_RATE} FROM {LABELLED_APPLICATIONS}
    WHERE num_inq_last_6m IS NOT NULL GROUP BY ALL
"""


def repayment_by_delinquencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repayment rate for each pair of all-time and 12-month worst delinquency codes."""
    return crosstabs.target_rate(
        _read_labelled_applications(spark, data_dir), _DELINQUENCY_COLUMNS, "label"
    )


REPAYMENT_BY_DELINQUENCIES = f"""
    SELECT max_delq_ever, max_delq_2_public_rec_last_12m, {_REPAYMENT_RATE} FROM {LABELLED_APPLICATIONS}
    WHERE max_delq_ever IS NOT NULL AND max_delq_2_public_rec_last_12m IS NOT NULL GROUP BY ALL
"""


def repayment_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repayment rate, binned by the age of the applicant's oldest account."""
    history_months = col("m_since_oldest_trade_open")
    return crosstabs.target_rate_by_band(
        _read_labelled_applications(spark, data_dir),
        history_months,
        _HISTORY_BANDS,
        "label",
    )


REPAYMENT_BY_HISTORY_LENGTH = f"""
    SELECT CASE WHEN m_since_oldest_trade_open > 180 THEN 'over 15 years'
                WHEN m_since_oldest_trade_open > 60 THEN '5-15 years' ELSE '0-5 years' END AS band,
           {_REPAYMENT_RATE}
    FROM {LABELLED_APPLICATIONS} WHERE m_since_oldest_trade_open IS NOT NULL GROUP BY ALL
"""


def classes_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate passengers by embarkation port and ticket class."""
    passengers = read_table(spark, data_dir, "passengers")
    return crosstabs.crosstab(passengers, ["embarked"], "pclass")


CLASSES_PER_PORT = """
    PIVOT (FROM passengers WHERE embarked IS NOT NULL AND pclass IS NOT NULL)
    ON pclass USING count(*) GROUP BY embarked
"""


def outcome_shares_by_port_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of passengers who died (0) and survived (1) by port and sex."""
    passengers = read_table(spark, data_dir, "passengers")
    return crosstabs.crosstab_percent(
        passengers, ["embarked", "sex"], "survived", levels=[0, 1]
    )


OUTCOME_SHARES_BY_PORT_AND_SEX = f"""
    SELECT embarked, sex, {sql.rounded_percent("sum(1 - survived)", "count(*)")} AS "0",
           {sql.rounded_percent("sum(survived)", "count(*)")} AS "1"
    FROM passengers WHERE embarked IS NOT NULL AND sex IS NOT NULL AND survived IN (0, 1)
    GROUP BY embarked, sex
"""


def class_totals_by_port_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class by port and sex, with row totals, port subtotals and a grand total."""
    passengers = read_table(spark, data_dir, "passengers")
    group_columns = ["embarked", "sex"]
    counts = crosstabs.crosstab(passengers, group_columns, "pclass", levels=[1, 2, 3])
    return crosstabs.with_margins(counts, group_columns)


CLASS_TOTALS_BY_PORT_AND_SEX = """
    SELECT embarked, sex, count(*) FILTER (pclass = 1) AS "1", count(*) FILTER (pclass = 2) AS "2",
           count(*) FILTER (pclass = 3) AS "3", count(*) AS total,
           bit_count(grouping(embarked, sex))::INT AS n_summed
    FROM passengers WHERE embarked IS NOT NULL AND sex IS NOT NULL AND pclass IN (1, 2, 3)
    GROUP BY ROLLUP (embarked, sex) HAVING total > 0
"""


def ports_of_each_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embarkation port's percentage of non-survivors (0) and of survivors (1)."""
    passengers = read_table(spark, data_dir, "passengers")
    return crosstabs.crosstab_percent(
        passengers, ["embarked"], "survived", [0, 1], of="column"
    )


PORTS_OF_EACH_OUTCOME = f"""
    SELECT embarked, {sql.rounded_percent("died", "sum(died) OVER ()")} AS "0",
           {sql.rounded_percent("lived", "sum(lived) OVER ()")} AS "1"
    FROM (
        SELECT embarked, sum(1 - survived) AS died, sum(survived) AS lived
        FROM passengers WHERE embarked IS NOT NULL AND survived IN (0, 1) GROUP BY embarked
    )
"""


def delinquency_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between repayment and each delinquency column."""
    return chi_square(
        _read_labelled_applications(spark, data_dir), _DELINQUENCY_COLUMNS, "label"
    )


DELINQUENCY_TESTS = sql.union_all(
    sql.chi_square_sql(LABELLED_APPLICATIONS, column, "label")
    for column in _DELINQUENCY_COLUMNS
)


def freight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of order line freight values."""
    lines = read_table(spark, data_dir, "shop_order_items")
    return distributions.histogram(lines, ["freight_value"])


FREIGHT_HISTOGRAM = sql.histogram("shop_order_items", ["freight_value"])


def amounts_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts per payment type, using 50 shared log-scale bins."""
    payments = Marketplace.from_folder(spark, data_dir).payments
    return distributions.log_histogram(payments, "amount", "payment_type")


AMOUNTS_BY_PAYMENT_TYPE = sql.log_histogram(
    f"(SELECT *, {AMOUNT} AS amount FROM shop_payments)", "amount", "payment_type"
)


def risk_estimate_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of the bureau risk estimate for repaid and defaulted applications.

    Estimates outside the form's bounds are data errors that would extend the curves far beyond
    the valid range. They are excluded and counted per label in `n_invalid`.
    """
    risk_column = "external_risk_estimate"
    applications = _read_labelled_applications(spark, data_dir)
    form = ApplicationForm.from_table(read_table(spark, data_dir, "credit_form_fields"))
    is_valid = col(risk_column).between(
        *form.bounds.get(risk_column, (-math.inf, math.inf))
    )
    invalid_counts = applications.groupBy("label").agg(
        count_if(~is_valid).alias("n_invalid")
    )
    densities = distributions.estimate_grouped_density(
        applications.filter(is_valid), risk_column, ["label"]
    )
    return densities.join(broadcast(invalid_counts), "label")


_CHECKED_ESTIMATES = f"""(
    SELECT label, external_risk_estimate, EXISTS (
        FROM credit_form_fields WHERE feature = 'external_risk_estimate'
        AND external_risk_estimate NOT BETWEEN min_value AND max_value) AS is_invalid
    FROM {LABELLED_APPLICATIONS}
)"""
_VALID_ESTIMATES = f"(FROM {_CHECKED_ESTIMATES} WHERE NOT is_invalid)"
RISK_ESTIMATE_DENSITIES = f"""
    FROM ({sql.density(_VALID_ESTIMATES, "external_risk_estimate", "label")})
    JOIN (SELECT label, count(*) FILTER (is_invalid) AS n_invalid FROM {_CHECKED_ESTIMATES}
          GROUP BY label) USING (label)
"""


def _read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_invalid_values(
        get_labelled_applications(read_table(spark, data_dir, "credit_applications"))
    )
