"""DuckDB reference SQL that defines the expected results of the passenger queries in tests."""

from tallyhouse.operators import sql
from tallyhouse.operators.sql import finite_or_null, rounded_percent, union_all
from tallyhouse.sources.schemas import SCHEMAS

_SCHEMA = SCHEMAS["passengers"]
_STRING_COLUMNS = [name for name, dtype in _SCHEMA.items() if dtype == "string"]
_NUMERIC_COLUMNS = [name for name, dtype in _SCHEMA.items() if dtype != "string"]
_FACTORS = ["sex", "pclass", "embarked", "parch", "sibsp"]
_VARIABLES = [
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "emb_q",
    "emb_s",
]
_SURVIVAL_PCT = rounded_percent("sum(survived)", "count(*)")

CLEANED = f"""(
    SELECT * REPLACE (
        coalesce({finite_or_null("age")}, (SELECT median({finite_or_null("age")}) FROM passengers)) AS age,
        {finite_or_null("fare")} AS fare, coalesce(cabin, 'Unknown') AS cabin)
    FROM passengers WHERE embarked IS NOT NULL
)"""
_WITH_OUTCOME = f"(SELECT * FROM {CLEANED} WHERE survived IN (0, 1))"

PASSENGER_SCHEMA_PROFILE = sql.non_null_counts_sql("passengers", _SCHEMA)
PASSENGER_NUMERIC_SUMMARY = sql.numeric_summary("passengers", _NUMERIC_COLUMNS)
PASSENGER_TEXT_SUMMARY = sql.text_summary("passengers", _STRING_COLUMNS)
PASSENGER_MISSING_PATTERNS = sql.missing_patterns("passengers", _SCHEMA)
PASSENGER_CLEANING = f"SELECT * FROM {CLEANED}"
PASSENGER_BOX_STATS = sql.box_stats(
    CLEANED, ["pclass", "sibsp", "parch", "age", "fare"]
)
PASSENGER_OUTLIER_SUMMARY = sql.outlier_summary(CLEANED, ["age", "fare"])
PASSENGER_HISTOGRAMS = sql.histogram(CLEANED, ["age", "fare"])
AGE_DENSITY_BY_SURVIVAL = sql.density(_WITH_OUTCOME, "age", "survived")

PASSENGER_VALUE_COUNTS = f"""
    SELECT column_name, level AS value, n, pct FROM ({sql.level_counts_sql("passengers", _STRING_COLUMNS)})
"""

PASSENGER_RARE_CATEGORIES = f"""
    SELECT * FROM ({sql.level_counts_sql("passengers", _FACTORS)}) WHERE pct < 1
"""

PASSENGER_MISSING_COUNTS = union_all(
    f"SELECT '{stage}' AS stage, * FROM ({sql.missing_counts(source, _SCHEMA)})"
    for stage, source in (("raw", "passengers"), ("clean", CLEANED))
)

PASSENGER_AGE_FILL_BY_GROUP = f"""
    SELECT passenger_id, coalesce(given, of_group, overall) AS age,
           CASE WHEN given IS NOT NULL THEN 'given' WHEN of_group IS NOT NULL THEN 'group'
                WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source
    FROM (
        SELECT passenger_id, {finite_or_null("age")} AS given, median(given) OVER () AS overall,
               CASE WHEN sex IS NOT NULL AND pclass IS NOT NULL
                    THEN median(given) OVER (PARTITION BY sex, pclass) END AS of_group
        FROM passengers
    )
"""

PASSENGER_ENCODING = f"""
    SELECT passenger_id, survived, pclass,
           CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code,
           age, sibsp, parch, fare, (embarked = 'Q')::INT AS emb_q, (embarked = 'S')::INT AS emb_s
    FROM {CLEANED}
"""

PASSENGER_OUTLIER_ROWS = f"""
    SELECT * EXCLUDE (outlier) FROM ({sql.outlier_rows_sql(CLEANED, ["age", "fare"])})
"""

PASSENGER_CORRELATION_MATRIX = sql.correlations_sql(
    f"(SELECT *, sex_code AS sex FROM ({PASSENGER_ENCODING}))", _VARIABLES
)

SURVIVAL_CORRELATIONS = f"""
    SELECT column_a AS column_name, n, r FROM ({PASSENGER_CORRELATION_MATRIX})
    WHERE column_b = 'survived'
"""

FARE_LOG_HISTOGRAM = f"""
    SELECT survived, bin, bin_low AS fare_low, bin_high AS fare_high, n
    FROM ({sql.log_histogram(CLEANED, "fare", "survived", [0, 1])})
"""

SURVIVAL_COUNTS_BY_FACTOR = f"""
    SELECT factor, level, survived, count(*) AS n,
           {rounded_percent("count(*)", "sum(count(*)) OVER (PARTITION BY factor, level)")} AS pct
    FROM ({sql.unpivot_sql(CLEANED, _FACTORS, keep="survived")})
    GROUP BY factor, level, survived QUALIFY survived IN (0, 1)
"""

SURVIVAL_BY_DECK = f"""
    SELECT cabin[1] AS deck, count(*) AS n, {_SURVIVAL_PCT} AS survival_pct
    FROM {_WITH_OUTCOME} WHERE cabin <> '' GROUP BY deck
"""

SURVIVAL_BY_CLASS_AND_SEX = f"""
    SELECT sex, pclass, count(*) AS n, avg(survived) AS survival_rate,
           {rounded_percent("sum(1 - survived)", "count(*)")} AS died_pct,
           {_SURVIVAL_PCT} AS survived_pct
    FROM {_WITH_OUTCOME} WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex, pclass
"""

SURVIVAL_BY_AGE_BAND = f"""
    SELECT CASE WHEN age > 60 THEN '61+' WHEN age > 50 THEN '51-60' WHEN age > 40 THEN '41-50'
                WHEN age > 30 THEN '31-40' WHEN age > 20 THEN '21-30' WHEN age > 10 THEN '11-20'
                ELSE '0-10' END AS age_band,
           count(*) AS n, sum(survived)::BIGINT AS n_survived, {_SURVIVAL_PCT} AS survival_pct
    FROM {_WITH_OUTCOME} WHERE age IS NOT NULL GROUP BY age_band
"""

SURVIVAL_BY_FAMILY_SIZE = f"""
    SELECT CASE sibsp::BIGINT + parch WHEN 0 THEN '0' WHEN 1 THEN '1-2' WHEN 2 THEN '1-2'
                ELSE '3+' END AS relatives,
           count(*) AS n, sum(survived)::BIGINT AS n_survived, {_SURVIVAL_PCT} AS survival_pct
    FROM {_WITH_OUTCOME} WHERE sibsp >= 0 AND parch >= 0 GROUP BY relatives
"""

PORT_CLASS_MIX = f"""
    SELECT embarked, pclass, count(*) AS n,
           100::DOUBLE * count(*) / max(port_size) AS class_share_pct,
           100 * avg(survived) AS survival_pct, 100 * max(class_rate) AS class_survival_pct
    FROM (
        SELECT *, count(*) OVER (PARTITION BY embarked) AS port_size,
               avg(survived) OVER (PARTITION BY pclass) AS class_rate
        FROM {_WITH_OUTCOME} WHERE pclass IS NOT NULL
    )
    GROUP BY embarked, pclass
"""

SURVIVAL_CONTINGENCY_TABLES = f"""
    SELECT factor, level, count(*) FILTER (survived = 0) AS n_died,
           count(*) FILTER (survived = 1) AS n_survived
    FROM ({sql.unpivot_sql(_WITH_OUTCOME, ["sex", "pclass", "embarked"], keep="survived")})
    GROUP BY factor, level
"""

SURVIVAL_CHI_SQUARE = union_all(
    sql.chi_square_sql(_WITH_OUTCOME, factor, "survived")
    for factor in ("sex", "pclass", "embarked")
)

PASSENGER_EXPLORATION_RUN = f"""
    SELECT 'rows' AS measure, 'raw' AS subject, count(*)::DOUBLE AS figure FROM passengers
    UNION ALL SELECT 'rows', 'clean', count(*) FROM {CLEANED}
    UNION ALL SELECT 'missing', column_name, n_missing FROM ({PASSENGER_MISSING_COUNTS})
              WHERE stage = 'raw' AND column_name IN ('age', 'cabin', 'embarked')
    UNION ALL SELECT 'outliers', column_name, n_outliers FROM ({PASSENGER_OUTLIER_SUMMARY})
    UNION ALL SELECT 'correlation', column_name, r FROM ({SURVIVAL_CORRELATIONS})
              WHERE column_name IN ('pclass', 'fare', 'sex')
    UNION ALL SELECT 'survival_pct', 'all', 100 * avg(survived) FROM {_WITH_OUTCOME}
    UNION ALL SELECT 'survival_pct', 'female', 100 * avg(survived) FROM {_WITH_OUTCOME}
              WHERE sex = 'female'
    UNION ALL SELECT 'survival_pct', 'male', 100 * avg(survived) FROM {_WITH_OUTCOME}
              WHERE sex = 'male'
    UNION ALL SELECT 'p_value', factor, p_value FROM ({SURVIVAL_CHI_SQUARE})
"""

# Expected contents of the published level tables, excluding the indicator column names.
LEVEL_COUNTS_BY_SEX_AND_CLASS = f"""
    WITH stacked AS (
        SELECT * FROM (
            SELECT 'embarked' AS factor, sex, pclass, embarked AS level FROM {CLEANED}
            UNION ALL SELECT 'deck', sex, pclass, nullif(left(cabin, 1), '') FROM {CLEANED}
        ) WHERE level IS NOT NULL
    ), cells AS (
        SELECT *, count(*) AS found FROM stacked
        WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY ALL
    )
    SELECT factor, sex, pclass, level, coalesce(found, 0) AS n,
           {rounded_percent("coalesce(found, 0)", "total")} AS pct,
           CASE WHEN level > min(level) OVER (PARTITION BY factor) THEN n END AS n_flagged
    FROM (SELECT factor, sex, pclass, sum(found) AS total FROM cells GROUP BY ALL)
    JOIN (SELECT DISTINCT factor, level FROM stacked) USING (factor)
    LEFT JOIN cells USING (factor, sex, pclass, level)
"""
