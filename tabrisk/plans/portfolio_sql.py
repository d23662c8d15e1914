"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.portfolio`."""

from tabrisk.credit import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabrisk.plans.shared_sql import LABELLED_CTE, rounded_ratio_sql, unpivot_sql

_BAD_RATE_AGGREGATES = f"""count(*) AS applicants, sum(is_bad_risk)::BIGINT AS bad_risk_count,
       {rounded_ratio_sql("100 * sum(is_bad_risk)", "count(*)", 2)} AS bad_risk_percent"""

GROUPED_CREDIT_RISK = f"""
WITH {LABELLED_CTE}
SELECT savings_status, employment_duration, {_BAD_RATE_AGGREGATES}
FROM labelled GROUP BY savings_status, employment_duration ORDER BY applicants DESC
"""

STANDARD_ANSWERS = f"""
WITH {LABELLED_CTE}
SELECT credit_risk, credit_risk_label, count(*) AS applicants,
       (SELECT count(*) FROM labelled) AS applicant_count,
       (SELECT avg(credit_amount) FROM labelled) AS average_credit_amount,
       (SELECT avg(duration_months) FROM labelled) AS average_duration_months
FROM labelled GROUP BY credit_risk, credit_risk_label
"""

FRONT_PAGE = f"""
WITH {LABELLED_CTE}
SELECT (SELECT count(*) FROM labelled) AS applicants,
       (SELECT count(*) FROM labelled WHERE credit_risk = 1) AS good_count,
       (SELECT count(*) FROM labelled WHERE credit_risk = 2) AS bad_count,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN words], ' ') AS model_title,
       (metadata_json ->> '$.holdout_metrics.roc_auc')::DOUBLE AS roc_auc,
       (metadata_json ->> '$.holdout_metrics.recall')::DOUBLE AS recall
FROM (SELECT metadata_json, string_split(metadata_json ->> 'final_model_name', '_') AS words FROM saved_model)
"""

LABELLED_BAD_RATES = f"""
WITH {LABELLED_CTE},
rates AS (
    SELECT cells.feature, coalesce(meaning, value) AS label, count(*) AS applicants,
           100 * sum(is_bad_risk) / count(*) AS bad_risk_percent
    FROM ({unpivot_sql("labelled", ["savings_status", "employment_duration"], keep="is_bad_risk")}) cells
    LEFT JOIN codebook ON codebook.feature = cells.feature AND code = value
    WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY bad_risk_percent, label)::INT AS rate_rank FROM rates
"""

CATEGORY_BAD_RATES = f"""
WITH {LABELLED_CTE}
SELECT feature, value AS code, {_BAD_RATE_AGGREGATES}
FROM ({unpivot_sql("labelled", CATEGORICAL_COLUMNS, keep="is_bad_risk")}) WHERE value IS NOT NULL GROUP BY feature, value
"""

APPLICANT_COUNT = (
    f"WITH {LABELLED_CTE} SELECT count(*) AS applicant_count FROM labelled"
)

RISK_COUNTS = f"""
WITH {LABELLED_CTE} SELECT credit_risk, credit_risk_label, count(*) AS applicants FROM labelled GROUP BY ALL
"""

AVERAGE_CREDIT_AMOUNT = f"WITH {LABELLED_CTE} SELECT avg(credit_amount) AS average_credit_amount FROM labelled"

AVERAGE_LOAN_DURATION = f"WITH {LABELLED_CTE} SELECT avg(duration_months) AS average_duration_months FROM labelled"

VALUE_COUNTS = f"""
SELECT feature, value, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS percent
FROM ({unpivot_sql("applicants", (*CATEGORICAL_COLUMNS, "credit_risk"), "{0}::VARCHAR")})
WHERE value IS NOT NULL GROUP BY feature, value
"""

LARGE_OR_LONG_BAD_LOANS = f"""
SELECT applicant_id, {", ".join(NUMERIC_COLUMNS)} FROM applicants
WHERE credit_risk = 2 AND (credit_amount > 10000 OR duration_months BETWEEN 48 AND 120)
"""

_DECODE_TEMPLATE = "coalesce((SELECT meaning FROM codebook WHERE feature = '{0}' AND code = applicants.{0}), {0}) AS {0}"

DECODED_LABELS = f"SELECT applicant_id, {', '.join(map(_DECODE_TEMPLATE.format, CATEGORICAL_COLUMNS))} FROM applicants"

TOP_LOANS = """
SELECT row_number() OVER (ORDER BY credit_amount DESC, applicant_id)::INT AS place,
       applicant_id, branch_id, credit_amount, duration_months, purpose, credit_risk
FROM applicants WHERE credit_amount IS NOT NULL QUALIFY place <= 100
"""

ARRIVAL_NUMBERS = "SELECT applicant_id, row_number() OVER (ORDER BY applicant_id) AS arrival_no FROM applicants"
