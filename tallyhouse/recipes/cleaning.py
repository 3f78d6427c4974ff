"""Missing-value handling, encoding, validation and sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from tallyhouse.credit.applications import LABELS, SPECIAL_CODES, find_range_violations
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.credit.sql import (
    FORM_DEFAULTS,
    UPLOAD_CONFORMED_ROWS,
    build_feature_select_list,
)
from tallyhouse.credit.uploads import parse_accepted_uploads
from tallyhouse.functions.values import named
from tallyhouse.marketplace.tables import CATEGORY
from tallyhouse.operators.cleaning import (
    clean_table,
    drop_missing,
    fill_defaults,
    fill_median,
    sentinels_to_null,
)
from tallyhouse.operators.codings import apply_encodings, fit_encodings
from tallyhouse.operators.encoding import map_values, one_hot
from tallyhouse.operators.sampling import sample_rows
from tallyhouse.operators.sql import finite_or_null
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import read_table


def passengers_with_age_and_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passengers with a missing age or fare."""
    return drop_missing(read_table(spark, data_dir, "passengers"), ["age", "fare"])


PASSENGERS_WITH_AGE_AND_FARE = (
    "SELECT * FROM passengers WHERE isfinite(age) AND isfinite(fare)"
)


def products_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing product categories with `Unknown`."""
    return fill_defaults(
        read_table(spark, data_dir, "shop_products"), {CATEGORY: "Unknown"}
    )


PRODUCTS_FOR_DISPLAY = f"""
    SELECT product_id, coalesce({CATEGORY}, 'Unknown') AS {CATEGORY} FROM shop_products
"""


def imputed_ages_and_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's age and fare, imputing missing values with the exact median."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "age", "fare"
    )
    return fill_median(passengers, ["age", "fare"])


IMPUTED_AGES_AND_FARES = f"""
    SELECT passenger_id, coalesce(a, median(a) OVER ()) AS age,
           coalesce(f, median(f) OVER ()) AS fare
    FROM (SELECT passenger_id, {finite_or_null("age")} AS a, {finite_or_null("fare")} AS f FROM passengers)
"""


def lines_for_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute price with the median and freight with zero, and drop order lines without a seller."""
    return clean_table(
        read_table(spark, data_dir, "shop_order_items"),
        medians=["price"],
        constants={"freight_value": Decimal(0)},
        required=["seller_id"],
    )


LINES_FOR_ACCOUNTING = """
    SELECT * REPLACE (
        coalesce(price, (SELECT median(price::DECIMAL(19,3)) FROM shop_order_items)) AS price,
        coalesce(freight_value, 0) AS freight_value)
    FROM shop_order_items WHERE seller_id IS NOT NULL
"""


def applications_without_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values in the applications with null so they do not distort means."""
    applications = read_table(spark, data_dir, "credit_applications")
    return sentinels_to_null(applications, CREDIT_FEATURES, SPECIAL_CODES)


APPLICATIONS_WITHOUT_CODES = f"""
    SELECT * REPLACE ({build_feature_select_list("CASE WHEN $ NOT IN (-7, -8, -9) THEN $ END")})
    FROM credit_applications
"""


def numeric_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each application's outcome as 0 or 1; pending and misspelt values become null."""
    applications = read_table(spark, data_dir, "credit_applications")
    outcomes = applications.select("application_id", "risk_performance")
    return map_values(outcomes, "risk_performance", LABELS)


NUMERIC_OUTCOMES = """
    SELECT application_id,
           CASE risk_performance WHEN 'Bad' THEN 0 WHEN 'Good' THEN 1 END AS risk_performance
    FROM credit_applications
"""


def payment_type_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the payment type, dropping the first category."""
    payments = read_table(spark, data_dir, "shop_payments")
    return one_hot(payments, "payment_type", "by")


PAYMENT_TYPE_INDICATORS = """
    SELECT * EXCLUDE (row_no)
    FROM (
        PIVOT (SELECT *, row_number() OVER () AS row_no, 'by_' || payment_type AS indicator
               FROM shop_payments)
        ON indicator IN (
            SELECT DISTINCT 'by_' || payment_type FROM shop_payments
            WHERE payment_type > (SELECT min(payment_type) FROM shop_payments) ORDER BY ALL)
        USING count(*)::INT
    )
"""


def pooled_indicator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the ten most frequent tickets, cabins and ports, and count rows per indicator.

    The encodings are fitted on labelled passengers. A null level represents the "other" bucket.
    """
    passengers = read_table(spark, data_dir, "passengers")
    labelled = passengers.filter(col("survived").isNotNull())
    encodings = fit_encodings(
        labelled, ["ticket", "cabin", "embarked"], max_levels=10, min_rows=2
    )
    count_structs = [
        struct(lit(column), lit(level).cast("string"), zeroifnull(F.sum(named(name))))
        for column, indicators, other_indicator in encodings
        for level, name in (*indicators.items(), (None, other_indicator))
    ]
    indicator_counts = inline(array(*count_structs)).alias(
        "factor", "level", "n_flagged"
    )
    return apply_encodings(passengers, encodings).agg(indicator_counts)


POOLED_INDICATOR_COUNTS = """
    WITH cells AS (
        UNPIVOT (SELECT survived, ticket, cabin, embarked FROM passengers)
        ON ticket, cabin, embarked INTO NAME factor VALUE level
    ), coded AS (
        SELECT factor, level FROM cells GROUP BY factor, level HAVING count(survived) >= 2
        QUALIFY row_number() OVER (PARTITION BY factor ORDER BY count(survived) DESC, level) <= 10
    )
    SELECT factor, level, sum(flag)::BIGINT AS n_flagged
    FROM (
        SELECT factor, coded.level, 1 AS flag FROM cells LEFT JOIN coded USING (factor, level)
        UNION ALL SELECT unnest(['ticket', 'cabin', 'embarked']), NULL, 0
    )
    GROUP BY factor, level
"""


def uploaded_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded values outside the form's bounds, since file uploads bypass form validation."""
    form = ApplicationForm.from_table(read_table(spark, data_dir, "credit_form_fields"))
    applicants = parse_accepted_uploads(read_table(spark, data_dir, "credit_uploads"))
    return find_range_violations(applicants, form.bounds, keys=["upload_id", "row_no"])


UPLOADED_RANGE_VIOLATIONS = f"""
    SELECT upload_id, row_no, feature, value, if(value < min_value, 'low', 'high') AS side
    FROM (
        UNPIVOT ({UPLOAD_CONFORMED_ROWS}) ON {", ".join(CREDIT_FEATURES)}
        INTO NAME feature VALUE value
    ) JOIN credit_form_fields USING (feature)
    WHERE value NOT IN (-7, -8, -9) AND value NOT BETWEEN min_value AND max_value
"""


def applications_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing application values with the form's defaults."""
    form = ApplicationForm.from_table(read_table(spark, data_dir, "credit_form_fields"))
    return fill_defaults(
        read_table(spark, data_dir, "credit_applications"), form.defaults
    )


APPLICATIONS_WITH_DEFAULTS = f"""
    SELECT application_id, risk_performance,
           {build_feature_select_list(f"coalesce({finite_or_null('sent.$')}, form.$, sent.$)")}
    FROM credit_applications AS sent, {FORM_DEFAULTS} AS form
"""


def orders_to_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 orders for manual review."""
    return sample_rows(read_table(spark, data_dir, "shop_orders"), "order_id")
