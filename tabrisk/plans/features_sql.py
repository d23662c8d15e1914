"""DuckDB reference queries for :mod:`tabrisk.plans.features`."""

from tabrisk.credit import PREDICTORS
from tabrisk.plans.shared_sql import (
    FINITE_BILLS_CTE,
    LABELLED_CTE,
    list_literal_sql,
    unpivot_sql,
)

_NUMERIC_COLUMNS = ("total_bill", "tip", "guests")
_CATEGORICAL_COLUMNS = ("sex", "smoker", "day_name", "meal")
_Z_SCORE_TEMPLATE = "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}_z"
_MIN_MAX_TEMPLATE = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1) AS {0}_scaled"

PREDICTORS_AND_TARGET = f"WITH {LABELLED_CTE} SELECT applicant_id, {', '.join(PREDICTORS)}, is_bad_risk FROM labelled"

STANDARD_SCALED = f"WITH {FINITE_BILLS_CTE} SELECT row_id, {', '.join(map(_Z_SCORE_TEMPLATE.format, _NUMERIC_COLUMNS))} FROM finite_bills"

RANGE_SCALED = f"WITH {FINITE_BILLS_CTE} SELECT row_id, {', '.join(map(_MIN_MAX_TEMPLATE.format, _NUMERIC_COLUMNS))} FROM finite_bills"

INDICATORS = f"""
WITH cells AS ({unpivot_sql("bills", _CATEGORICAL_COLUMNS, keep="row_id")}),
vocabulary AS (
    SELECT list((feature, value) ORDER BY list_position({list_literal_sql(_CATEGORICAL_COLUMNS)}, feature), value) AS entries
    FROM (SELECT DISTINCT feature, value FROM cells WHERE value IS NOT NULL))
SELECT row_id, [list_contains(own, entry)::INT FOR entry IN entries] AS indicators,
       [entry[1] || '_' || entry[2] FOR entry IN entries IF list_contains(own, entry)] AS active_names
FROM (SELECT row_id, list((feature, value)) AS own, (FROM vocabulary) AS entries FROM cells GROUP BY row_id)
"""
