"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.regression`."""

from tabrisk.plans.shared_sql import FINITE_BILLS_CTE

PREDICTED_TIPS = f"""
WITH {FINITE_BILLS_CTE}
SELECT row_id, intercept + slope * total_bill AS predicted_tip, tip - predicted_tip AS residual, slope, intercept
FROM (SELECT *, (SELECT nullif(regr_slope(tip, total_bill), 'nan') FROM finite_bills) AS slope,
             (SELECT regr_intercept(tip, total_bill) FROM finite_bills) AS intercept
      FROM finite_bills WHERE total_bill IS NOT NULL)
"""
