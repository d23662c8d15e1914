"""DuckDB reference queries for :mod:`tabrisk.plans.forms`."""

from tabrisk.plans.shared_sql import (
    ACTION_EXPR,
    CONTRIBUTIONS_CTE,
    FORBIDDEN_PREDICTORS_SQL,
    FORMS_CTE,
    SCORES_CTE,
    VALID_FORM_CELLS_CTE,
    band,
    validate_cells_sql,
    trim_sql,
)

FORM_VERDICTS = f"WITH {FORMS_CTE} SELECT id AS submission_id, errors IS NULL AS accepted, errors FROM verdicts"

CONVERTED_AMOUNTS = rf"""
WITH amounts AS (
    SELECT DISTINCT submission_id, {trim_sql("credit_amount")} AS written,
           if(regexp_full_match(written, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), try_cast(written AS DOUBLE),
               NULL) AS number
    FROM submissions)
SELECT submission_id, CASE WHEN isfinite(number) THEN 'ok' WHEN written != '' THEN 'failed'
ELSE 'missing' END AS status,
       if(isfinite(number), number, NULL) AS as_double, try_cast(trunc(as_double) AS BIGINT) AS as_whole,
       as_whole::VARCHAR AS as_text
FROM amounts
"""

ASSESSMENTS = f"""
WITH {FORMS_CTE}, {VALID_FORM_CELLS_CTE}, {SCORES_CTE}, {CONTRIBUTIONS_CTE}
SELECT id AS submission_id, if(p >= threshold, 'bad', 'good') AS predicted_class,
       (p >= threshold)::INT AS predicted_bad_risk,
       p AS bad_risk_probability, threshold AS decision_threshold, 100 * p AS risk_score, {band("p")} AS risk_band,
       {ACTION_EXPR} AS suggested_action, risk[:5] AS top_risk_factors, protective[:5] AS top_protective_factors
FROM scores JOIN factors USING (id)
"""

WHAT_IF_COMPARISONS = f"""
WITH {FORMS_CTE},
edits AS (
    SELECT scenario_id, change.feature, change.new_value, position
    FROM (SELECT scenario_id, unnest(changes) AS change, generate_subscripts(changes, 1) AS position FROM scenarios)
    QUALIFY position = max(position) OVER (PARTITION BY scenario_id, change.feature)),
edited_cells AS (
    SELECT scenario_id AS id, feature, if(position IS NULL, value, new_value) AS value
    FROM scenarios JOIN sent_cells ON sent_cells.id = submission_id LEFT JOIN edits USING (scenario_id, feature)),
{validate_cells_sql("updated_cells", "edited_cells")},
outcomes AS MATERIALIZED (
    SELECT scenario_id, submission_id, row_number() OVER (ORDER BY scenario_id) AS number,
           CASE WHEN id IS NULL THEN 'no_submission' WHEN errors IS NOT NULL THEN 'invalid_original'
                WHEN scenario_id IN (SELECT id FROM updated_cells WHERE message IS NOT NULL)
                  OR scenario_id IN (SELECT scenario_id FROM edits WHERE feature IN {FORBIDDEN_PREDICTORS_SQL}) THEN 'invalid_updated'
                ELSE 'ok' END AS status
    FROM scenarios LEFT JOIN verdicts ON id = submission_id),
cells AS (
    SELECT -number AS id, feature, value
    FROM outcomes JOIN form_cells ON form_cells.id = submission_id WHERE status = 'ok'
    UNION ALL SELECT number, feature, value FROM outcomes JOIN updated_cells ON id = scenario_id WHERE status = 'ok'),
{SCORES_CTE}, {CONTRIBUTIONS_CTE},
assessed AS (SELECT * FROM scores JOIN factors USING (id))
SELECT scenario_id, status, original.p AS original_probability, updated.p AS updated_probability,
       updated.p - original.p AS probability_change, 100 * probability_change AS score_change,
       {band("original.p")} AS original_band, {band("updated.p")} AS updated_band,
       original.risk[:3] AS original_risk_factors, updated.risk[:3] AS updated_risk_factors
FROM outcomes LEFT JOIN assessed original ON original.id = -number LEFT JOIN assessed updated ON updated.id = number
"""
