"""DuckDB SQL equivalents of the final results of the streams in :mod:`tabrisk.plans.streams`."""

from tabrisk.plans.shared_sql import (
    FORMS_CTE,
    RAW_RECORDS_CTE,
    SCORES_CTE,
    VALID_FORM_CELLS_CTE,
    band,
)

_SCORED_FORMS_CTE = f"{FORMS_CTE}, {VALID_FORM_CELLS_CTE}, {SCORES_CTE}"

INGEST_TOTALS = f"""
WITH {RAW_RECORDS_CTE}
SELECT file_id, count(credit_risk) AS loaded_rows, count(*) - count(credit_risk) AS quarantined_rows,
       count(*) FILTER (credit_risk = 2) AS bad_risk_rows,
       coalesce(sum(credit_amount::BIGINT), 0)::BIGINT AS total_amount
FROM split_lines LEFT JOIN sound USING (file_id, line_no) WHERE len(fields) > 0 GROUP BY file_id
"""

ANSWERS = f"""
WITH {_SCORED_FORMS_CTE}
SELECT id AS submission_id, errors IS NULL AS accepted, p AS bad_risk_probability,
       CASE WHEN p >= threshold THEN 'bad' WHEN p < threshold THEN 'good' END AS predicted_class,
       100 * p AS risk_score, {band("p")} AS risk_band
FROM verdicts LEFT JOIN scores USING (id)
"""

DAILY_BANDS = f"""
WITH {_SCORED_FORMS_CTE}
SELECT submitted_at::DATE AS submitted_on, coalesce({band("p")}, 'REJECTED') AS outcome, count(*) AS forms,
       avg(p) AS mean_probability
FROM verdicts LEFT JOIN scores USING (id) GROUP BY ALL
"""

BRANCH_MONTHS = """
SELECT branch_id, date_trunc('month', applied_at)::DATE AS applied_month, count(*) AS applicants,
       count(*) FILTER (credit_risk IN (1, 2)) AS labelled_count, count(*) FILTER (credit_risk = 2) AS bad_count,
       100 * bad_count / nullif(labelled_count, 0) AS bad_risk_percent, avg(credit_amount) AS average_credit_amount
FROM applicants GROUP BY branch_id, applied_month
"""
