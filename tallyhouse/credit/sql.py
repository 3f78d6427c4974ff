"""DuckDB reference SQL used to test the credit queries that do not require a model."""

from tallyhouse.operators.sql import correlations_sql, rounded_percent, union_all
from tallyhouse.sources.schemas import CREDIT_FEATURES


def build_feature_select_list(template: str) -> str:
    """Build a select list with one aliased expression per feature, replacing `$` with its name."""
    return ", ".join(
        f"{template.replace('$', name)} AS {name}" for name in CREDIT_FEATURES
    )


CLEANED_APPLICATIONS = f"""(
    SELECT application_id, CASE risk_performance WHEN 'Good' THEN 1 WHEN 'Bad' THEN 0 END AS label,
           {build_feature_select_list("CASE WHEN isfinite($) AND $ > -1 THEN $ END")}
    FROM credit_applications
)"""
LABELLED_APPLICATIONS = (
    f"(SELECT * FROM {CLEANED_APPLICATIONS} WHERE label IS NOT NULL)"
)

CREDIT_FEATURE_PROFILE = union_all(f"""
    SELECT '{name}' AS feature, count(*) FILTER (raw = -7) AS n_code_7,
           count(*) FILTER (raw = -8) AS n_code_8, count(*) FILTER (raw = -9) AS n_code_9,
           count(*) FILTER (x IS NULL AND coalesce(raw, 0) NOT IN (-7, -8, -9)) AS n_other_missing,
           count(x) AS n_present, avg(x) AS mean,
           CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
           CASE WHEN min(x) < max(x) THEN avg(e ** 3) / avg(e ** 2) ** 1.5 END AS log_skewness
    FROM (
        SELECT {name} AS raw, CASE WHEN isfinite(raw) AND raw > -1 THEN raw END AS x,
               x - avg(x) OVER () AS d, ln(1 + x) - avg(ln(1 + x)) OVER () AS e
        FROM credit_applications
    )
    """ for name in CREDIT_FEATURES)

CREDIT_CORRELATION_MATRIX = f"""
    SELECT column_a AS feature_a, column_b AS feature_b, n, r
    FROM ({correlations_sql(f"(SELECT {build_feature_select_list('ln(1 + $)')} FROM {CLEANED_APPLICATIONS})", CREDIT_FEATURES)})
    WHERE column_a < column_b
"""

CREDIT_BAD_RATE_BY_BAND = f"""
    SELECT CASE WHEN external_risk_estimate > 80 THEN '81+'
                WHEN external_risk_estimate > 70 THEN '71-80'
                WHEN external_risk_estimate > 60 THEN '61-70'
                WHEN external_risk_estimate IS NULL THEN 'missing' ELSE '0-60' END AS band,
           count(*) AS n, count(*) FILTER (label = 0) AS n_bad,
           {rounded_percent("n_bad", "n")} AS bad_pct
    FROM {LABELLED_APPLICATIONS} GROUP BY band
"""

CREDIT_FEATURE_AUC = union_all(f"""
    SELECT '{name}' AS feature, count(*) FILTER (label = 1) AS n_good,
           count(*) FILTER (label = 0) AS n_bad,
           (sum(mid_rank * label) - n_good * (n_good + 1) / 2) / nullif(n_good * n_bad, 0) AS auc
    FROM (
        SELECT label, rank() OVER (ORDER BY {name})
                      + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS mid_rank
        FROM {LABELLED_APPLICATIONS} WHERE {name} IS NOT NULL
    )
    """ for name in CREDIT_FEATURES)

CREDIT_RANGE_VALIDATION = f"""
    SELECT application_id, feature, value, if(value < min_value, 'low', 'high') AS side
    FROM (
        UNPIVOT credit_applications ON {", ".join(CREDIT_FEATURES)} INTO NAME feature VALUE value
    ) JOIN credit_form_fields USING (feature)
    WHERE NOT isnan(value) AND value NOT IN (-7, -8, -9)
      AND (value < min_value OR value > max_value)
"""


def build_feature_medians_sql(source: str) -> str:
    """Build SQL for each feature's counts and medians over the non-null values in `source`."""
    return union_all(f"""
        SELECT '{name}' AS feature, count({name}) AS n_present,
               count(*) - count({name}) AS n_missing, median({name}) AS median,
               median(ln(1 + {name})) AS log_median
        FROM {source}
        """ for name in CREDIT_FEATURES)


CREDIT_FEATURE_MEDIANS = build_feature_medians_sql(LABELLED_APPLICATIONS)

CREDIT_PREPARED_FEATURES = f"""
    SELECT application_id,
           {build_feature_select_list("ln(1 + coalesce($, median($) FILTER (label IS NOT NULL) OVER (), 0))")}
    FROM {CLEANED_APPLICATIONS}
"""

CREDIT_SPLIT_LEAKAGE = f"""
    SELECT label, count(*) FILTER (is_test) AS n_test,
           count(*) FILTER (is_test AND is_learned AND has_features) AS n_refiled,
           100::DOUBLE * n_refiled / nullif(n_test, 0) AS refiled_pct
    FROM (
        SELECT label, application_id % 5 = 0 AS is_test,
               coalesce({", ".join(CREDIT_FEATURES)}) IS NOT NULL AS has_features,
               bool_or(NOT is_test) OVER (
                   PARTITION BY label, {", ".join(CREDIT_FEATURES)}) AS is_learned
        FROM {LABELLED_APPLICATIONS}
    )
    GROUP BY label
"""

_PARSED_UPLOADS = """(
    SELECT upload_id, coalesce(records[1], []) AS header, coalesce(records[2:], []) AS body
    FROM (
        SELECT upload_id, [
            [regexp_replace(field[2:], '^"(.*)"$', '\\1')
             FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*")?[^,]*')]
            FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\\x{FEFF}', ''), '\\r?\\n')
            IF line <> ''
        ] AS records
        FROM credit_uploads
    )
)"""

UPLOAD_COLUMN_CHECK = f"""
    SELECT upload_id, len(absent) = 0 AS accepted, len(absent)::INT AS n_missing,
           coalesce(array_to_string(absent, ','), '') AS missing_columns,
           len([name FOR name IN header IF NOT list_contains(required, name)])::INT AS n_extra,
           len(body) AS n_records
    FROM (
        SELECT *, [name FOR name IN required IF NOT list_contains(header, name)] AS absent
        FROM {_PARSED_UPLOADS},
             (SELECT coalesce(list(feature ORDER BY feature), []) AS required
              FROM credit_form_fields)
    )
"""

_FIELD_VALUE = """
    try_cast(regexp_extract(fields[list_position(header, '$')],
                            '^ *(-?[0-9]+([.][0-9]+)?) *\\z', 1) AS DOUBLE)
"""
_UPLOADED_RECORDS = f"""(
    SELECT upload_id, row_no::INT AS row_no, header, {build_feature_select_list(_FIELD_VALUE)}
    FROM (
        SELECT upload_id, header, unnest(body) AS fields, generate_subscripts(body, 1) AS row_no
        FROM {_PARSED_UPLOADS}
    )
)"""

UPLOAD_CONFORMED_ROWS = f"""
    SELECT * EXCLUDE (header) FROM {_UPLOADED_RECORDS}
    WHERE list_has_all(header, {list(CREDIT_FEATURES)})
"""

FORM_DEFAULTS = f"""(
    SELECT {build_feature_select_list("max(default_value) FILTER (feature = '$')")} FROM credit_form_fields
)"""
_N_DEFAULTED = " + ".join(
    f"(sent.{name} IS NULL AND form.{name} IS NOT NULL)::INT"
    for name in CREDIT_FEATURES
)
UPLOAD_DEFAULT_COMPLETION = f"""
    SELECT upload_id, row_no, {build_feature_select_list("coalesce(sent.$, form.$)")},
           {_N_DEFAULTED} AS n_defaulted
    FROM {_UPLOADED_RECORDS} AS sent, {FORM_DEFAULTS} AS form
    WHERE list_has_any(header, {list(CREDIT_FEATURES)})
"""
