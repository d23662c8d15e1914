"""DuckDB reference queries for :mod:`tabrisk.plans.evaluation`."""

from tabrisk.plans.shared_sql import LABELLED_CTE, rounded_ratio_sql

# Parquet statistics ignore NaN, and DuckDB prunes range filters that they appear to satisfy, so filter NaN explicitly.
_SCORES_CTE = f"""{LABELLED_CTE},
scores AS (
    SELECT model_name, fold, branch_id, probability AS p, is_bad_risk = 1 AS bad
    FROM (SELECT DISTINCT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability))
    JOIN labelled USING (applicant_id))"""


def _confusion_matrix_sql(predicted_bad: str) -> str:
    return f"""count(*) FILTER (NOT bad AND NOT {predicted_bad}) AS tn, count(*) FILTER (NOT bad AND {predicted_bad}) AS fp,
       count(*) FILTER (bad AND NOT {predicted_bad}) AS fn, count(*) FILTER (bad AND {predicted_bad}) AS tp"""


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _auc_sql(group_by: str, fold_filter: str) -> str:
    """Build a query for ROC AUC per group, computed from the mean rank of the bad-risk scores (Mann-Whitney U)."""
    return f"""
    SELECT {group_by}, (avg(mid_rank) FILTER (bad) - (count(*) FILTER (bad) + 1) / 2) / nullif(count(*) FILTER (NOT bad),
           0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by}
        ORDER BY p) + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mid_rank
          FROM scores WHERE {fold_filter})
    GROUP BY {group_by}"""


_COST_CURVE_CTE = f"""curve AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY total_cost, recall_bad DESC, f1 DESC,
           threshold_percent) = 1 AS chosen
    FROM (SELECT model_name, step::INT AS threshold_percent, {_confusion_matrix_sql("p >= step / 100")}, 5 * fn + fp AS total_cost,
                 {rounded_ratio_sql("tp", "tp + fn", 4)} AS recall_bad,
                 {rounded_ratio_sql("2 * tp", "2 * tp + fp + fn", 4)} AS f1
          FROM (SELECT *, unnest(range(10, 91)) AS step FROM scores WHERE fold != 0) GROUP BY model_name, step))"""

COST_CURVE = f"WITH {_SCORES_CTE}, {_COST_CURVE_CTE} SELECT * FROM curve"

HOLDOUT_PERFORMANCE = f"""
WITH {_SCORES_CTE}, {_COST_CURVE_CTE},
points AS (
    SELECT DISTINCT model_name, 'default' AS operating_point, 0.5::DOUBLE AS threshold FROM scores
    UNION ALL SELECT model_name, 'cost_sensitive', threshold_percent / 100 FROM curve WHERE chosen),
counts AS (
    SELECT model_name, operating_point, threshold, {_confusion_matrix_sql("p >= threshold")}, 5 * fn + fp AS total_cost,
           total_cost / count(*) AS mean_cost, (tp + tn) / count(*) AS accuracy, (fp + fn) / count(*) AS error_rate,
           {_safe_ratio_sql("tp", "tp + fp")} AS precision_bad, {_safe_ratio_sql("tp", "tp + fn")} AS recall_bad,
           {_safe_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM points JOIN scores USING (model_name) WHERE fold = 0 GROUP BY model_name, operating_point, threshold)
SELECT * FROM counts JOIN ({_auc_sql("model_name", "fold = 0")}) USING (model_name)
"""

ROC_CURVE = f"""
WITH {_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, p AS threshold,
           count(*) FILTER (bad) OVER falling AS tp, count(*) FILTER (NOT bad) OVER falling AS fp
    FROM scores WHERE fold = 0 WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC)
    UNION SELECT model_name, 0, NULL, 0, 0 FROM scores WHERE fold = 0)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr
FROM points WINDOW model AS (PARTITION BY model_name)
"""

FOLD_METRICS = f"""
WITH {_SCORES_CTE},
folds AS (
    SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric, fold,
           unnest([{_safe_ratio_sql("tp + tn", "tp + tn + fp + fn")}, {_safe_ratio_sql("tp", "tp + fp")}, {_safe_ratio_sql("tp", "tp + fn")},
                   {_safe_ratio_sql("2 * tp", "2 * tp + fp + fn")}, roc_auc]) AS fold_value
    FROM (SELECT model_name, fold, {_confusion_matrix_sql("p > 0.5")} FROM scores GROUP BY model_name, fold)
    JOIN ({_auc_sql("model_name, fold", "fold != 0")}) USING (model_name, fold))
SELECT *, avg(fold_value) OVER across AS mean_value, stddev_pop(fold_value) OVER across AS std_value
FROM folds WINDOW across AS (PARTITION BY model_name, metric)
"""

MODEL_RANKING = f"""
WITH {_SCORES_CTE}, {_COST_CURVE_CTE},
evidence AS (
    SELECT model_name, threshold_percent / 100 AS threshold,
           {rounded_ratio_sql("total_cost", "tn + fp + fn + tp", 4)} AS oof_cost,
           recall_bad AS oof_recall, f1 AS oof_f1, cv_auc, cv_auc_std
    FROM curve
    JOIN (SELECT model_name, round(avg(roc_auc), 4) AS cv_auc, round(stddev_pop(roc_auc), 4) AS cv_auc_std
          FROM ({_auc_sql("model_name, fold", "fold != 0")}) GROUP BY model_name) USING (model_name)
    WHERE chosen)
SELECT *, row_number() OVER (ORDER BY oof_cost, cv_auc DESC, oof_recall DESC, oof_f1 DESC, cv_auc_std,
       model_name)::INT AS place,
       place = 1 AS selected
FROM evidence
"""

BRANCH_METRICS = f"""
WITH {_SCORES_CTE}
SELECT scores.model_name, scores.branch_id, count(*) AS n, count(*) FILTER (bad) AS bad_count, roc_auc,
       avg(CASE WHEN bad AND p < 0.5 THEN 5 WHEN NOT bad AND p >= 0.5 THEN 1 ELSE 0 END) AS mean_cost
FROM scores JOIN ({_auc_sql("model_name, branch_id", "true")}) ranked
  ON ranked.model_name = scores.model_name AND ranked.branch_id IS NOT DISTINCT FROM scores.branch_id
GROUP BY ALL
"""
