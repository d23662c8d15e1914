"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.scoring`."""

from tabrisk.credit import PREDICTORS
from tabrisk.plans.shared_sql import (
    ACTION_EXPR,
    APPLICANT_CELLS_CTE,
    CONTRIBUTIONS_CTE,
    RAW_RECORDS_CTE,
    SCORES_CTE,
    band,
    unpivot_sql,
)

PREDICTIONS = f"""
WITH {APPLICANT_CELLS_CTE}, {SCORES_CTE}
SELECT id AS applicant_id, p AS bad_risk_probability, (p >= threshold)::INT AS predicted_bad_risk,
       if(p >= threshold, 'bad', 'good') AS decision_label, 100 * p AS risk_score, {band("p")} AS risk_band,
       {ACTION_EXPR} AS suggested_action
FROM scores
"""

BAND_EXAMPLES = f"""
WITH {RAW_RECORDS_CTE},
numbered AS MATERIALIZED (SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, * FROM sound),
cells AS ({unpivot_sql("numbered", PREDICTORS, "{0}::VARCHAR", keep="id")}),
{SCORES_CTE}, {CONTRIBUTIONS_CTE},
banded AS (
    SELECT *, {band("p")} AS risk_band,
           abs(p - CASE risk_band WHEN 'LOW' THEN 0.05 WHEN 'MODERATE' THEN 0.45 ELSE 0.75 END) AS gap
    FROM scores)
SELECT risk_band, file_id, line_no, count(*) OVER (PARTITION BY risk_band) AS band_rows, p AS bad_risk_probability,
       100 * p AS risk_score, if(p >= threshold, 'bad', 'good') AS predicted_class,
       risk[:5] AS top_risk_factors, protective[:5] AS top_protective_factors
FROM banded JOIN numbered USING (id) JOIN factors USING (id)
QUALIFY row_number() OVER (PARTITION BY risk_band ORDER BY round(gap, 12), id) = 1
"""

SHAPLEY_VALUES = f"""
WITH {APPLICANT_CELLS_CTE}, {SCORES_CTE}, {CONTRIBUTIONS_CTE}
SELECT id AS applicant_id, input_name, contribution,
       (FROM constant_margin) + (SELECT sum(leaf_value * list_product([step.z FOR step IN path]))
           FROM leaves) AS base_value
FROM contributions
"""

REASON_CODES = f"""
WITH {APPLICANT_CELLS_CTE}, {SCORES_CTE}, {CONTRIBUTIONS_CTE}
SELECT id AS applicant_id, if(contribution > 0, 'risk', 'protective') AS direction,
       row_number() OVER (PARTITION BY id, direction ORDER BY abs(contribution) DESC, input_name)::INT AS place,
       feature AS source_feature,
       replace(feature, '_', ' ') || if(code != '' AND x = 0, ' is not ', ' = ')
           || if(code = '', filled, meaning || ' (' || code || ')') AS reason,
       contribution
FROM contributions JOIN inputs USING (id, input_name) LEFT JOIN codebook USING (feature, code)
WHERE abs(contribution) > 1e-8 QUALIFY place <= 5
"""

PREDICTOR_RANKING = f"""
WITH {APPLICANT_CELLS_CTE}, {SCORES_CTE}, {CONTRIBUTIONS_CTE},
totals AS (
    SELECT feature, coalesce(sum(size), 0) AS importance
    FROM (SELECT unnest(features, recursive := true) FROM saved_model)
    LEFT JOIN (SELECT feature, avg(abs(contribution)) AS size
               FROM contributions JOIN inputs USING (id, input_name) GROUP BY feature, input_name) USING (feature)
    GROUP BY feature)
SELECT row_number() OVER (ORDER BY importance DESC, feature)::INT AS place, * FROM totals QUALIFY place <= 15
"""

BAND_OUTCOMES = f"""
WITH {APPLICANT_CELLS_CTE}, {SCORES_CTE}
SELECT {band("p")} AS risk_band, count(*) AS applicants, avg(p) AS mean_probability,
       coalesce(sum(credit_amount), 0)::BIGINT AS total_amount,
       count(*) FILTER (credit_risk IN (1, 2)) AS labelled_count,
       count(*) FILTER (credit_risk = 2) AS bad_count, bad_count / nullif(labelled_count, 0) AS bad_rate,
       5 * count(*) FILTER (credit_risk = 2 AND p < threshold)
           + count(*) FILTER (credit_risk = 1 AND p >= threshold) AS total_cost
FROM scores JOIN applicants ON applicant_id = id GROUP BY risk_band
"""
