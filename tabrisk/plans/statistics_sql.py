"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.statistics`."""

from tabrisk.credit import NUMERIC_COLUMNS
from tabrisk.plans.shared_sql import FINITE_BILLS_CTE, LABELLED_CTE, unpivot_sql

_BILL_NUMBERS_CTE = f"""{FINITE_BILLS_CTE},
numbers AS ({unpivot_sql("finite_bills", ["total_bill", "tip", "guests"], "{0}::DOUBLE")})"""
_MEASURES_CTE = f"numbers AS ({unpivot_sql('applicants', NUMERIC_COLUMNS, '{0}::DOUBLE', keep='applicant_id, credit_risk')})"

CENTRAL_TENDENCY = f"""
WITH {_BILL_NUMBERS_CTE}
SELECT feature, count(value) AS n, avg(value) AS mean_value, median(value) AS median_value,
       first(value ORDER BY frequency DESC, value) AS mode_value
FROM (SELECT *, count(value) OVER (PARTITION BY feature, value) AS frequency FROM numbers) GROUP BY feature
"""

DISPERSION = f"""
WITH {_BILL_NUMBERS_CTE}
SELECT feature, count(value) AS n, max(value) - min(value) AS value_range, var_samp(value) AS sample_variance,
       stddev_samp(value) AS sample_std, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM numbers GROUP BY feature
"""

DISTRIBUTION_SHAPE = f"""
WITH {_BILL_NUMBERS_CTE}
SELECT feature, count(value) AS n,
       if(n >= 3 AND min(value) = max(value), 0, skewness(value)) AS sample_skewness,
       if(n >= 4 AND min(value) = max(value), 0, kurtosis(value)) AS excess_kurtosis
FROM numbers GROUP BY feature
"""

CROSSTAB = """
SELECT sex, smoker, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY sex) AS percent_of_sex,
       100 * n / sum(n) OVER () AS percent_of_all
FROM bills WHERE sex IS NOT NULL AND smoker IS NOT NULL GROUP BY sex, smoker
"""

MEASURE_SUMMARIES = f"""
WITH {_MEASURES_CTE}
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM numbers GROUP BY feature
"""

_FENCE_EXPRS = (
    "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
)

STRICT_OUTLIERS = f"""
WITH {_MEASURES_CTE}
SELECT feature, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS outliers
FROM (SELECT *, {_FENCE_EXPRS} FROM ({MEASURE_SUMMARIES})) JOIN numbers USING (feature) GROUP BY ALL
"""

_MIDPOINT_QUANTILE_TEMPLATE = (
    "(sorted[1 + floor({0} * (n - 1))::INT] + sorted[1 + ceil({0} * (n - 1))::INT]) / 2"
)

MIDPOINT_OUTLIERS = f"""
WITH {_MEASURES_CTE},
fences AS (
    SELECT feature, n, {_MIDPOINT_QUANTILE_TEMPLATE.format(0.25)} AS q1, {_MIDPOINT_QUANTILE_TEMPLATE.format(0.75)} AS q3, {_FENCE_EXPRS}
    FROM (SELECT feature, count(value) AS n, list(value ORDER BY value) AS sorted FROM numbers GROUP BY feature))
SELECT fences.*, count(*) FILTER (value <= lower_fence) AS low_outliers,
       count(*) FILTER (value >= upper_fence) AS high_outliers
FROM fences JOIN numbers USING (feature) GROUP BY ALL
"""

PEARSON_MATRIX = f"""
WITH {_MEASURES_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'nan') AS pearson_r
FROM numbers a JOIN numbers b USING (applicant_id) GROUP BY ALL
"""

TARGET_CORRELATION = f"""
WITH {_MEASURES_CTE}
SELECT row_number() OVER (ORDER BY abs(pearson_r) DESC, feature)::INT AS place, *
FROM (SELECT feature, count(value) AS n, nullif(corr(value, credit_risk), 'nan') AS pearson_r
      FROM numbers WHERE credit_risk IN (1, 2) GROUP BY feature)
"""

CLASS_MEANS = f"""
WITH {LABELLED_CTE}
SELECT credit_risk_label, count(*) AS applicants, avg(age_years) AS mean_age_years,
       avg(credit_amount) AS mean_credit_amount, avg(duration_months) AS mean_duration_months
FROM labelled GROUP BY credit_risk_label
"""

BRANCH_LIKELIHOODS = f"""
WITH {LABELLED_CTE},
branches AS (
    SELECT branch_id, count(*) AS n, sum(is_bad_risk)::BIGINT AS bad_count,
           (SELECT avg(is_bad_risk) FROM labelled) AS rate
    FROM labelled GROUP BY branch_id)
SELECT branch_id, n, bad_count, rate AS overall_rate, exp(log_mass) AS probability, log_mass AS log_probability
FROM (SELECT *, if(rate IN (0, 1), 0, lgamma(n + 1) - lgamma(bad_count + 1) - lgamma(n - bad_count + 1)
                                      + bad_count * ln(rate) + (n - bad_count) * ln(1 - rate)) AS log_mass
      FROM branches)
"""
