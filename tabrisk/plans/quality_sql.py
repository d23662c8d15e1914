"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.quality`."""

from tabrisk.credit import CATEGORICAL_COLUMNS, CREDIT_COLUMNS, NUMERIC_COLUMNS
from tabrisk.plans.cleaning_sql import BILL_COLUMNS
from tabrisk.plans.shared_sql import FINITE_BILLS_CTE, list_literal_sql, unpivot_sql

_OBSERVED_CODES_CTE = f"""observed AS (
    SELECT feature, value AS code, count(*) AS observed_rows
    FROM ({unpivot_sql("applicants", CATEGORICAL_COLUMNS)}) WHERE value IS NOT NULL GROUP BY ALL)"""
_DUPLICATE_COUNT_EXPR = f"count(*) - count(DISTINCT ({', '.join(CREDIT_COLUMNS)}))"
_APPLICANT_COLUMNS = ("applicant_id", "branch_id", "applied_at", *CREDIT_COLUMNS)

DATA_DICTIONARY = f"""
WITH {_OBSERVED_CODES_CTE}
SELECT feature, code, field_no, coalesce(observed.observed_rows, 0) AS observed_rows,
       CASE WHEN meaning IS NULL THEN 'undocumented' WHEN observed.code IS NULL THEN 'unused'
           ELSE 'observed' END AS status,
       meaning, upper(coalesce(plain_wording, meaning)[1]) || coalesce(plain_wording, meaning)[2:] AS display_label
FROM observed FULL JOIN codebook USING (feature, code) LEFT JOIN field_specs USING (feature)
"""

UNKNOWN_CODES = f"WITH {_OBSERVED_CODES_CTE} SELECT * FROM observed ANTI JOIN codebook USING (feature, code)"

CSV_COLUMN_KINDS = rf"""
WITH {FINITE_BILLS_CTE}
SELECT feature AS column_name, list_position({list_literal_sql(BILL_COLUMNS)}, feature) AS column_no,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'float'
            WHEN count(value) > 0 THEN 'text' END AS kind,
       count(value) AS filled_rows, count(*) - count(value) AS empty_rows,
       CASE kind WHEN 'integer' THEN count(DISTINCT try_cast(value AS HUGEINT))
                 WHEN 'float' THEN count(DISTINCT try_cast(value AS DOUBLE))
                 ELSE count(DISTINCT value) END AS distinct_values
FROM ({unpivot_sql("finite_bills", BILL_COLUMNS, "nullif({0}::VARCHAR, '')")}) GROUP BY feature
"""

RULE_FINDINGS = f"""
SELECT * FROM (
    SELECT 'missing_value' AS rule, feature AS column_name, 'error' AS severity, count(*) - count(value) AS violations
    FROM ({unpivot_sql("applicants", CREDIT_COLUMNS, "{0}::VARCHAR")}) GROUP BY feature
    UNION ALL SELECT 'undocumented_code', feature, 'error', sum(observed_rows)::BIGINT
        FROM ({UNKNOWN_CODES}) GROUP BY feature
    UNION ALL SELECT 'not_positive_whole', feature, 'error', count(*) FILTER (value <= 0)
              FROM ({unpivot_sql("applicants", NUMERIC_COLUMNS)}) GROUP BY feature
    UNION ALL SELECT 'unknown_outcome', 'credit_risk', 'error', count(*) FROM applicants WHERE credit_risk NOT IN (1, 2)
    UNION ALL SELECT 'absent_class', 'credit_risk', 'error', 2 - count(DISTINCT credit_risk)
              FROM applicants WHERE credit_risk IN (1, 2)
    UNION ALL SELECT 'duplicate_rows', NULL, 'warning', {_DUPLICATE_COUNT_EXPR} FROM applicants)
WHERE violations > 0
"""

QUALITY_OVERVIEW = f"""
SELECT count(*) AS row_count, 21 AS column_count,
       21 * count(*) - ({" + ".join(f"count({name})" for name in CREDIT_COLUMNS)}) AS missing_cells,
       {_DUPLICATE_COUNT_EXPR} AS duplicate_rows,
       coalesce(100 * (1 - missing_cells / nullif(21 * count(*), 0)), 0) AS completeness_percent
FROM applicants
"""

COLUMN_PROFILE = f"""
SELECT feature AS column_name, list_position({list_literal_sql(_APPLICANT_COLUMNS)}, feature) AS column_no,
       count(*) - count(value) AS missing_values, count(DISTINCT value) AS distinct_values,
       CASE WHEN feature = 'applied_at' THEN 'timestamp_ntz' WHEN feature IN {list_literal_sql(CATEGORICAL_COLUMNS)} THEN 'string'
            ELSE 'bigint' END AS data_type
FROM ({unpivot_sql("applicants", _APPLICANT_COLUMNS, "{0}::VARCHAR")}) GROUP BY feature
"""
