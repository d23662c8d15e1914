"""DuckDB reference queries for :mod:`tabrisk.plans.charts`."""

from tabrisk.plans.shared_sql import FINITE_BILLS_CTE, LABELLED_CTE, unpivot_sql

_PLOTTED_COLUMNS = ("age_years", "credit_amount", "duration_months")
_DENSITY_EXPR = (
    "avg(exp(-0.5 * pow((x - total_bill) / h, 2))) / (h * sqrt(2 * pi())) AS density"
)

AMOUNT_HISTOGRAM = f"""
WITH {LABELLED_CTE},
binned AS (
    SELECT credit_risk_label, min(credit_amount) OVER () AS lo, max(credit_amount) OVER () AS hi,
           if(hi = lo, 0, least(35 * (credit_amount - lo) // (hi - lo), 34)) AS own_bin
    FROM labelled WHERE credit_amount IS NOT NULL)
SELECT credit_risk_label, bin::INT AS bin_no, lo + bin * (hi - lo) / 35 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 35 AS bin_end, count(*) FILTER (own_bin = bin) AS applicants
FROM (SELECT *, unnest(range(35)) AS bin FROM binned) GROUP BY ALL
"""

AGE_HISTOGRAM = """
SELECT bin::INT AS bin_no, 10 * bin::DOUBLE AS bin_start, 10 * bin::DOUBLE + 10 AS bin_end,
       count(age_years) AS applicants
FROM range(10) AS bins(bin)
LEFT JOIN (SELECT age_years FROM applicants WHERE age_years BETWEEN 0 AND 100) ON least(age_years // 10, 9) = bin
GROUP BY bin
"""

BOX_STATS = f"""
WITH {LABELLED_CTE},
numbers AS (SELECT * FROM ({unpivot_sql("labelled", _PLOTTED_COLUMNS, "{0}::DOUBLE", keep="credit_risk_label")})
    WHERE value IS NOT NULL),
boxes AS (
    SELECT feature, credit_risk_label, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS q2,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY feature, credit_risk_label)
SELECT feature, credit_risk_label, n, q1, q2, q3, least(min(value) FILTER (value >= low), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS outliers
FROM boxes JOIN numbers USING (feature, credit_risk_label) GROUP BY feature, credit_risk_label, n, q1, q2, q3
"""

PAIR_BINS = f"""
WITH {LABELLED_CTE},
used AS (SELECT * FROM labelled WHERE age_years + credit_amount + duration_months IS NOT NULL),
binned AS (
    SELECT *, min(value) OVER (PARTITION BY feature) AS lo, max(value) OVER (PARTITION BY feature) AS hi,
           if(hi = lo, 0, least(20 * (value - lo) // (hi - lo), 19))::INT AS bin
    FROM ({unpivot_sql("used", _PLOTTED_COLUMNS, keep="applicant_id, credit_risk_label, installment_rate")}))
SELECT x.feature AS feature_x, y.feature AS feature_y, x.credit_risk_label, x.bin AS bin_x, y.bin AS bin_y,
       count(*) AS applicants, avg(x.installment_rate) AS mean_installment_rate
FROM binned x JOIN binned y ON x.applicant_id = y.applicant_id AND x.feature < y.feature GROUP BY ALL
"""

DENSITY_CURVE = f"""
WITH {FINITE_BILLS_CTE},
shape AS (
    SELECT min(total_bill) AS lo, max(total_bill) AS hi, stddev_samp(total_bill) * pow(count(total_bill), -0.2) AS h
    FROM finite_bills HAVING lo < hi),
grid AS (SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM shape))
SELECT point::INT AS point_no, x, {_DENSITY_EXPR} FROM grid, finite_bills GROUP BY point, x, h
"""

VIOLINS = f"""
WITH {FINITE_BILLS_CTE},
days AS (
    SELECT day_name, count(total_bill) AS n, avg(total_bill) AS mean_value, median(total_bill) AS median_value,
           min(total_bill) AS lo, max(total_bill) AS hi, stddev_samp(total_bill) * pow(n, -0.2) AS h
    FROM finite_bills GROUP BY day_name HAVING lo < hi),
grid AS (SELECT *, lo + point * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100)) AS point FROM days))
SELECT day_name, point::INT AS point_no, x, {_DENSITY_EXPR}, n, mean_value, median_value
FROM grid JOIN finite_bills USING (day_name) GROUP BY day_name, point, x, h, n, mean_value, median_value
"""
