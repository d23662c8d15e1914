"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.reports`."""

from tabrisk.credit import CATEGORICAL_COLUMNS, CREDIT_COLUMNS, NUMERIC_COLUMNS
from tabrisk.plans.shared_sql import RAW_RECORDS_CTE, unpivot_sql


def _report_section_sql(section: str, query: str) -> str:
    """Build SQL that unpivots a query with a ``feature`` column and one column per item into report rows."""
    cast_query = f"SELECT feature, COLUMNS(* EXCLUDE feature)::DOUBLE FROM ({query})"
    unpivot_clause = (
        "UNPIVOT INCLUDE NULLS (figure FOR item IN (COLUMNS(* EXCLUDE feature)))"
    )
    return f"SELECT '{section}' AS section, feature, item, figure FROM ({cast_query}) {unpivot_clause}"


_OVERVIEW_QUERY = f"""
SELECT 'all' AS feature, count(*) AS "rows",
       21 * count(*) - ({" + ".join(f"count({name})" for name in CREDIT_COLUMNS)}) AS missing_cells,
       coalesce(100 * (1 - missing_cells / nullif(21 * count(*), 0)), 0) AS completeness_percent,
       count(*) - count(DISTINCT ({", ".join(CREDIT_COLUMNS)})) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM sound) AS unsound_rows
FROM parsed"""
_COLUMN_PROFILE_TEMPLATE = """
SELECT feature, count(*) - count(value) AS missing, count(DISTINCT value) AS "distinct" FROM {} GROUP BY feature"""
_TARGET_BALANCE_QUERY = """
SELECT 'credit_risk' AS feature, count(*) FILTER (credit_risk = 1) AS good_count,
       count(*) FILTER (credit_risk = 2) AS bad_count,
       100 * good_count / nullif(count(*), 0) AS good_percent, 100 * bad_count / nullif(count(*), 0) AS bad_percent
FROM parsed"""
_RANGES_QUERY = """
SELECT feature, min(value) AS min, avg(value) AS mean, median(value) AS median, max(value) AS max
FROM numbers WHERE feature != 'credit_risk' GROUP BY feature"""

QUALITY_FIGURES = f"""
WITH {RAW_RECORDS_CTE},
codes AS ({unpivot_sql("parsed", CATEGORICAL_COLUMNS)}),
numbers AS ({unpivot_sql("parsed", (*NUMERIC_COLUMNS, "credit_risk"))})
{_report_section_sql("overview", _OVERVIEW_QUERY)}
UNION ALL {_report_section_sql("column", _COLUMN_PROFILE_TEMPLATE.format("codes"))}
UNION ALL {_report_section_sql("column", _COLUMN_PROFILE_TEMPLATE.format("numbers"))}
UNION ALL SELECT 'code', feature, value, count(*) FROM codes WHERE value IS NOT NULL GROUP BY feature, value
UNION ALL {_report_section_sql("target", _TARGET_BALANCE_QUERY)}
UNION ALL {_report_section_sql("numeric", _RANGES_QUERY)}
"""

_CLASS_BALANCE_QUERY = """
SELECT if(credit_risk = 2, 'bad', 'good') AS feature, count(*) AS count,
       100 * count(*) / sum(count(*)) OVER () AS percent,
       avg(age_years) AS mean_age_years, avg(credit_amount) AS mean_credit_amount,
       avg(duration_months) AS mean_duration_months
FROM sound GROUP BY credit_risk"""
_OUTLIERS_QUERY = """
SELECT feature, lower_fence, upper_fence, count(*) FILTER (value < lower_fence OR value > upper_fence) AS count
FROM (SELECT feature, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM summaries)
JOIN numbers USING (feature) GROUP BY ALL"""
_CORRELATIONS_QUERY = "SELECT feature, nullif(corr(value, credit_risk), 'nan') AS pearson FROM numbers GROUP BY feature"

EXPLORATORY_FIGURES = f"""
WITH {RAW_RECORDS_CTE},
codes AS ({unpivot_sql("sound", CATEGORICAL_COLUMNS, keep="credit_risk")}),
numbers AS ({unpivot_sql("sound", NUMERIC_COLUMNS, keep="credit_risk")}),
summaries AS (
    SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max
    FROM numbers GROUP BY feature)
{_report_section_sql("class", _CLASS_BALANCE_QUERY)}
UNION ALL {_report_section_sql("numeric", "FROM summaries")}
UNION ALL {_report_section_sql("outlier", _OUTLIERS_QUERY)}
UNION ALL {_report_section_sql("correlation", _CORRELATIONS_QUERY)}
UNION ALL SELECT 'code_count', feature, value, count(*) FROM codes GROUP BY feature, value
UNION ALL SELECT 'code_bad_percent', feature, value, 100 * avg(credit_risk - 1) FROM codes GROUP BY feature, value
"""
