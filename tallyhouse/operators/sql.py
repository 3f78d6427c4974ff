"""DuckDB SQL reference implementations of the statistical operators, used by the tests.

Each query builder takes `source`, a table name or a parenthesised subquery, and returns a query.
They follow the textbook definitions and share no logic with the Spark operators.
"""

from collections.abc import Iterable, Sequence


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half to even to one decimal place."""
    return (
        f"round_even(1000::DOUBLE * ({numerator}) / nullif({denominator}, 0), 0) / 10"
    )


def unpivot_sql(source: str, columns: Sequence[str], keep: str = "NULL AS kept") -> str:
    """Unpivot the non-null values into rows with a `factor` and a string `level`."""
    return union_all(
        f"SELECT '{name}' AS factor, {name}::VARCHAR AS level, {keep} FROM {source} "
        f"WHERE {name} IS NOT NULL"
        for name in columns
    )


def non_null_counts_sql(source: str, schema: dict[str, str]) -> str:
    """Select each column's position, data type, row count and non-missing count."""
    return union_all(
        f"SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, "
        f"count(*) AS n_rows, count({finite_or_null(name) if data_type == 'double' else name}) AS n_present "
        f"FROM {source}"
        for position, (name, data_type) in enumerate(schema.items(), start=1)
    )


def missing_counts(source: str, schema: dict[str, str]) -> str:
    """Count the missing and non-missing values in each column."""
    return f"""
        SELECT column_name, n_rows, n_rows - n_present AS n_missing, n_present,
               100::DOUBLE * (n_rows - n_present) / nullif(n_rows, 0) AS missing_pct,
               n_present / nullif(n_rows, 0) AS present_fraction
        FROM ({non_null_counts_sql(source, schema)})
    """


def missing_patterns(source: str, schema: dict[str, str]) -> str:
    """Count the rows for each combination of missing columns."""
    missing_names = ", ".join(
        f"CASE WHEN {finite_or_null(name) if data_type == 'double' else name} IS NULL THEN '{name}' END"
        for name, data_type in schema.items()
    )
    return f"""
        SELECT concat_ws(',', {missing_names}) AS missing_columns, list_count([{missing_names}])::INT AS n_columns,
               count(*) AS n_rows, 100::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
        FROM {source} GROUP BY missing_columns, n_columns
    """


def numeric_summary(source: str, columns: Sequence[str]) -> str:
    """Compute the count, mean, standard deviation, min, max and quartiles of each column."""
    return union_all(f"""
        SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {finite_or_null(f"{name}::DOUBLE")} AS x FROM {source})
        """ for name in columns)


def text_summary(source: str, columns: Sequence[str]) -> str:
    """Compute the count, distinct count and most frequent value of each column."""
    return union_all(f"""
        SELECT '{name}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n, count(*) AS n_distinct,
               first(v ORDER BY k DESC, v) AS top_value, max(k) AS top_count
        FROM (SELECT {name} AS v, count(*) AS k FROM {source} WHERE v IS NOT NULL GROUP BY v)
        """ for name in columns)


def level_counts_sql(source: str, columns: Sequence[str]) -> str:
    """Compute the count and percentage of each level in each column."""
    return f"""
        SELECT factor AS column_name, level, count(*) AS n,
               100::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY factor) AS pct
        FROM ({unpivot_sql(source, columns)}) GROUP BY factor, level
    """


def iqr_fences_sql(source: str, column: str) -> str:
    """Select all rows, adding `column` as `x` along with its quartiles and IQR fences."""
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (
            SELECT *, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT *, {finite_or_null(f"{column}::DOUBLE")} AS x FROM {source})
        )
    """


def outlier_rows_sql(source: str, columns: Sequence[str]) -> str:
    """Select the rows outside each column's IQR fences."""
    return union_all(f"""
        SELECT '{name}' AS column_name, if(x < lower_fence, 'low', 'high') AS side, x AS outlier,
               * EXCLUDE (x, q1, q3, lower_fence, upper_fence)
        FROM ({iqr_fences_sql(source, name)}) WHERE x < lower_fence OR x > upper_fence
        """ for name in columns)


def outlier_summary(source: str, columns: Sequence[str]) -> str:
    """Compute each column's IQR fences and outlier count."""
    outlier_count = "count(*) FILTER (x < lower_fence OR x > upper_fence)"
    return union_all(f"""
        SELECT '{name}' AS column_name, max(lower_fence) AS lower_fence,
               max(upper_fence) AS upper_fence, {outlier_count} AS n_outliers,
               {rounded_percent(outlier_count, "count(*)")} AS outlier_pct
        FROM ({iqr_fences_sql(source, name)})
        """ for name in columns)


def box_stats(source: str, columns: Sequence[str]) -> str:
    """Compute each column's quartiles, whiskers and outlier count."""
    within_fences = "x BETWEEN lower_fence AND upper_fence"
    return union_all(f"""
        SELECT '{name}' AS column_name, count(x) AS n, max(q1) AS q1, median(x) AS median,
               max(q3) AS q3, min(x) FILTER ({within_fences}) AS whisker_low,
               max(x) FILTER ({within_fences}) AS whisker_high,
               count(*) FILTER (NOT {within_fences}) AS n_outliers
        FROM ({iqr_fences_sql(source, name)})
        """ for name in columns)


def correlations_sql(source: str, columns: Sequence[str]) -> str:
    """Compute the sample size `n` and Pearson correlation `r` for every ordered pair of columns."""
    structs = ", ".join(
        f"{{'name': '{name}', 'x': {name}::DOUBLE}}" for name in columns
    )
    both_finite = "FILTER (isfinite(a.x) AND isfinite(b.x))"
    return f"""
        SELECT a.name AS column_a, b.name AS column_b, count(*) {both_finite} AS n,
               CASE WHEN min(a.x) {both_finite} < max(a.x) {both_finite} AND min(b.x) {both_finite} < max(b.x) {both_finite}
                    THEN corr(a.x, b.x) {both_finite} END AS r
        FROM (
            SELECT a, unnest(cells) AS b
            FROM (
                SELECT [{structs}] AS cells, unnest(cells) AS a
                FROM (SELECT 1) LEFT JOIN {source} ON true
            )
        )
        GROUP BY column_a, column_b
    """


def histogram(source: str, columns: Sequence[str], bins: int = 20) -> str:
    """Count each column's values in equal-width bins."""
    return union_all(f"""
        WITH v AS (SELECT {name}::DOUBLE AS x FROM {source} WHERE isfinite({name}::DOUBLE)),
        span AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
        binned AS (
            SELECT if(lo = hi, 0, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})) AS b
            FROM v, span
        )
        SELECT '{name}' AS column_name, i::INT AS bin, lo + i * (hi - lo) / {bins} AS bin_low,
               lo + (i + 1) * (hi - lo) / {bins} AS bin_high,
               (SELECT count(*) FROM binned WHERE b = i) AS n
        FROM range({bins}) AS steps(i), span WHERE lo < hi OR (lo = hi AND i = 0)
        """ for name in columns)


def log_histogram(
    source: str, column: str, hue: str, levels: Sequence = (), bins: int = 50
) -> str:
    """Count values per `hue` level in shared log-scale bins, defaulting to all observed levels."""
    observed_levels = f"DISTINCT {hue} AS level FROM {source} WHERE {hue} IS NOT NULL"
    return f"""
        WITH levels AS (SELECT {f"unnest({list(levels)}) AS level" if levels else observed_levels}),
        v AS (
            SELECT {hue} AS of_level, CASE WHEN {column} > 0 THEN log10({column}::DOUBLE) END AS x
            FROM {source} WHERE isfinite({column}::DOUBLE) AND {hue} IN (FROM levels)
        ),
        span AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
        binned AS (
            SELECT of_level, CASE WHEN x IS NULL THEN -1 WHEN lo = hi THEN 0
                   ELSE least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) END AS b
            FROM v, span
        )
        SELECT level AS {hue}, i::INT AS bin,
               CASE WHEN i >= 0 THEN pow(10, lo + i * (hi - lo) / {bins}) END AS bin_low,
               CASE WHEN i >= 0 THEN pow(10, lo + (i + 1) * (hi - lo) / {bins}) END AS bin_high,
               (SELECT count(*) FROM binned WHERE b = i AND of_level = level) AS n
        FROM range(-1, {bins}) AS steps(i), levels, span
    """


def density(source: str, column: str, by: str) -> str:
    """Evaluate each group's Gaussian kernel density estimate at 100 points."""
    return f"""
        WITH v AS (SELECT {by}, {column} AS x FROM {source} WHERE isfinite({column})),
        shape AS (
            SELECT {by}, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 2 * h AS lo,
                   max(x) + 2 * h AS hi
            FROM v GROUP BY {by} HAVING min(x) < max(x)
        ),
        curve AS (
            SELECT {by}, i::INT AS point_no, lo + i * (hi - lo) / 99 AS point,
                   avg(exp(-0.5 * pow((lo + i * (hi - lo) / 99 - x) / h, 2))
                       / (h * sqrt(2 * pi()))) AS height
            FROM v JOIN shape USING ({by}), range(100) AS steps(i) GROUP BY ALL
        )
        SELECT {by}, point_no, point AS {column}, if(height < 1e-300, 0, height) AS density
        FROM curve
    """


# With h = statistic / 2 and shape a = dof / 2, the upper tail is the integral of the gamma density
# from h to infinity. Substituting t = h + exp(u) makes the integrand smooth, so the trapezoidal
# rule is accurate to many digits.
_CHI_SQUARE_TAIL = """
    list_sum(list_transform(range(-12000, 2400), lambda i: exp(
        (dof / 2 - 1) * ln(statistic / 2 + exp(i / 200)) - statistic / 2 - exp(i / 200)
        + i / 200 - lgamma(dof / 2)))) / 200
"""


def chi_square_sql(source: str, factor: str, target: str) -> str:
    """Compute one factor's chi-square test on the full contingency table, including empty cells."""
    return f"""
        WITH pairs AS (
            SELECT {factor} AS a, {target} AS b FROM {source} WHERE a IS NOT NULL AND b IS NOT NULL
        ),
        size AS (
            SELECT count(*) AS n,
                   if(n = 0, 0, (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1)) AS dof
            FROM pairs
        ),
        cells AS (
            SELECT coalesce(k, 0) AS observed, k_a::DOUBLE * k_b / n AS expected, dof
            FROM (SELECT a, count(*) AS k_a FROM pairs GROUP BY a)
            JOIN (SELECT b, count(*) AS k_b FROM pairs GROUP BY b) ON true
            LEFT JOIN (SELECT a, b, count(*) AS k FROM pairs GROUP BY a, b) USING (a, b), size
        ),
        test AS (
            SELECT n, dof, if(dof = 0, 0, (
                SELECT sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2)
                           / expected)
                FROM cells)) AS statistic
            FROM size
        ),
        tail AS (SELECT *, CASE WHEN dof = 0 THEN 1 ELSE {_CHI_SQUARE_TAIL} END AS p FROM test)
        SELECT '{factor}' AS factor, n, dof, statistic, if(p < 1e-300, 0, p) AS p_value,
               p < 0.05 AS significant
        FROM tail
    """
