"""DuckDB reference queries for :mod:`tabrisk.plans.cleaning`."""

from tabrisk.plans.shared_sql import FINITE_BILLS_CTE, list_literal_sql, unpivot_sql

BILL_COLUMNS = "row_id payment_id total_bill tip guests sex smoker day_name meal payer_name card_ref paid_on".split()

_MEAN_FILL_TEMPLATE = "coalesce({0}, (SELECT avg({0}) FROM {1})) AS {0}"
_MODE_FILL_TEMPLATE = "coalesce({0}, (SELECT {0} FROM {1} WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {0}"

CLEAN_BILLS = f"""
WITH {FINITE_BILLS_CTE},
kept AS (
    SELECT * REPLACE (nullif(lower(trim(payer_name, ' ')), '') AS payer_name,
           nullif(lower(trim(smoker, ' ')), '') AS smoker)
    FROM finite_bills WHERE payment_id IS NOT NULL AND total_bill IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY payment_id))
SELECT row_id, payment_id, payer_name, {_MODE_FILL_TEMPLATE.format("smoker", "kept")}, total_bill, {_MEAN_FILL_TEMPLATE.format("tip", "kept")},
       kept.tip IS NULL AS tip_filled
FROM kept
"""

COMPLETE_COLUMNS = f"""
WITH {FINITE_BILLS_CTE}
SELECT feature AS column_name, list_position({list_literal_sql(BILL_COLUMNS)}, feature) AS column_no,
       count(*) - count(value) AS missing_values, missing_values = 0 AS kept
FROM ({unpivot_sql("finite_bills", BILL_COLUMNS, "{0}::VARCHAR")}) GROUP BY feature
"""

COMPLETE_ROWS = (
    f"WITH {FINITE_BILLS_CTE} SELECT * FROM finite_bills WHERE COLUMNS(*) IS NOT NULL"
)

DISTINCT_BILLS = f"""
WITH {FINITE_BILLS_CTE}
SELECT min(row_id) AS row_id, {", ".join(BILL_COLUMNS[1:])}, count(*) AS copies FROM finite_bills GROUP BY ALL
"""

FIRST_PER_PAYMENT = f"""
WITH {FINITE_BILLS_CTE} SELECT * FROM finite_bills QUALIFY row_id = min(row_id) OVER (PARTITION BY payment_id)
"""

MEAN_AND_MODE_FILLED = f"""
WITH {FINITE_BILLS_CTE}
SELECT row_id, {", ".join(_MEAN_FILL_TEMPLATE.format(name, "finite_bills") for name in ("total_bill", "tip", "guests"))},
       {_MODE_FILL_TEMPLATE.format("sex", "bills")}, {_MODE_FILL_TEMPLATE.format("smoker", "bills")}
FROM finite_bills
"""

MEDIAN_FILLED = f"""
WITH {FINITE_BILLS_CTE}
SELECT row_id, coalesce(total_bill, median(total_bill) OVER ()) AS total_bill,
       coalesce(tip, median(tip) OVER ()) AS tip,
       coalesce(guests, median(guests) OVER ()) AS guests
FROM finite_bills
"""

_ORDERED_FILL_QUERY = f"""
WITH {FINITE_BILLS_CTE}
SELECT row_id, last_value(total_bill IGNORE NULLS) OVER passed AS total_bill,
       last_value(tip IGNORE NULLS) OVER passed AS tip,
       last_value(smoker IGNORE NULLS) OVER passed AS smoker
FROM finite_bills"""

FORWARD_FILLED = f"{_ORDERED_FILL_QUERY} WINDOW passed AS (ORDER BY row_id)"

BACKWARD_FILLED = f"{_ORDERED_FILL_QUERY} WINDOW passed AS (ORDER BY row_id DESC)"

RESHAPED_STRINGS = """
SELECT row_id, payer_name[1:5] AS name_head, payer_name[3:5] AS name_middle,
       payer_name[greatest(size - 9, 1):greatest(size - 4, 0)] AS name_tail,
       len(regexp_extract_all(payer_name, 'A'))::INT AS a_count, (instr(payer_name, ' ') - 1)::INT AS first_space,
       replace(payer_name, ' ', '_') AS underscored,
       repeat('*', (60 - size) // 2) || payer_name || repeat('*', (61 - size) // 2) AS centered,
       array_to_string(string_split(card_ref, ''), '-') AS dashed,
       regexp_replace(payment_id, '^[+-]?', '\\0' || repeat('0', 50 - length(payment_id))) AS zero_filled
FROM (SELECT *, length(payer_name) AS size FROM bills)
"""

ISO_DATES = r"""
SELECT row_id, strftime(CASE
    WHEN regexp_full_match(written, '[1-9]\d{3}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
    WHEN regexp_full_match(written, '[1-9]\d{3}\.\d\d\.\d\d') THEN try_strptime(written, '%Y.%m.%d')
    WHEN regexp_full_match(written, '\d\d/\d\d/[1-9]\d{3}') THEN try_strptime(written, '%d/%m/%Y')
    WHEN regexp_full_match(written, '[A-Za-z]{3} \d\d?,[1-9]\d{3}') THEN try_strptime(written, '%b %d,%Y')
    END, '%Y-%m-%d') AS iso_date
FROM (SELECT row_id, trim(paid_on, ' ') AS written FROM bills)
"""
