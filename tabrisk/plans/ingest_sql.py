"""DuckDB reference queries for :mod:`tabrisk.plans.ingest`."""

from tabrisk.credit import CATEGORICAL_COLUMNS, CREDIT_COLUMNS
from tabrisk.plans.shared_sql import RAW_RECORDS_CTE, unpivot_sql

FILE_STATUS = """
SELECT file_id,
       CASE WHEN content IS NULL THEN 'missing' WHEN listed IS NULL THEN 'unlisted'
            WHEN sha256(content) = pinned_sha256 THEN 'verified' ELSE 'mismatch' END AS status,
       sha256(content) AS sha256, strlen(content) AS byte_count
FROM (SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM raw_lines GROUP BY file_id)
FULL JOIN (SELECT *, true AS listed FROM raw_files) USING (file_id)
"""

PARSED_RECORDS = f"WITH {RAW_RECORDS_CTE} SELECT * FROM parsed"

VERIFIED_RECORDS = f"{PARSED_RECORDS} WHERE file_id IN (SELECT file_id FROM ({FILE_STATUS}) WHERE status = 'verified')"

FILE_CHECKS = f"""
WITH {RAW_RECORDS_CTE},
cell_faults AS (
    SELECT file_id,
           count(*) FILTER (value IS NULL) AS gaps,
           count(value) FILTER (kind = 'coded' AND meaning IS NULL) AS strange_codes,
           count(*) FILTER (kind = 'measure' AND (number <= 0 OR number != floor(number))) AS odd_measures,
           list_sort(list(DISTINCT number) FILTER (kind = 'target' AND number IS NOT NULL)) AS outcomes
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number
          FROM ({unpivot_sql("parsed", CREDIT_COLUMNS, "{0}::VARCHAR", keep="file_id")}))
    JOIN field_specs USING (feature)
    LEFT JOIN (SELECT feature, code AS value, meaning FROM codebook) USING (feature, value)
    GROUP BY file_id),
row_counts AS (
    SELECT file_id, count(*) AS records, count(DISTINCT ({", ".join(CREDIT_COLUMNS)})) AS different
    FROM parsed GROUP BY file_id)
SELECT file_id, record_count,
       record_count - coalesce(records, 0) AS unparsed_lines,
       coalesce(gaps, 0) AS missing_values,
       coalesce(strange_codes, 0) AS unknown_codes,
       coalesce(odd_measures, 0) AS bad_measures,
       coalesce(records - different, 0) AS duplicate_rows,
       coalesce(outcomes = [1, 2], false) AS targets_ok,
       coalesce(record_count = expected_rows, true) AS count_ok,
       targets_ok AND count_ok AND unparsed_lines + missing_values + unknown_codes + bad_measures = 0 AS is_valid
FROM (SELECT file_id, count(*) FILTER (len(fields) > 0) AS record_count FROM split_lines GROUP BY file_id)
LEFT JOIN cell_faults USING (file_id) LEFT JOIN row_counts USING (file_id) LEFT JOIN raw_files USING (file_id)
"""

ANALYTICS_TABLE = f"""
WITH {RAW_RECORDS_CTE}
SELECT row_number() OVER (ORDER BY file_id, line_no) AS applicant_id,
       {", ".join(name if name in CATEGORICAL_COLUMNS else f"{name}::BIGINT AS {name}" for name in CREDIT_COLUMNS)},
       if(credit_risk = 2, 'bad', 'good') AS credit_risk_label, (credit_risk - 1)::BIGINT AS is_bad_risk
FROM sound
"""

DELIVERED_RISK = f"""
WITH {RAW_RECORDS_CTE},
accepted AS (
    SELECT file_id FROM split_lines LEFT JOIN sound USING (file_id, line_no) JOIN raw_files USING (file_id)
    WHERE len(fields) > 0 AND file_id IN (SELECT file_id FROM ({FILE_STATUS}) WHERE status = 'verified')
    GROUP BY file_id, expected_rows
    HAVING count(credit_risk) = count(*) AND count(DISTINCT credit_risk) = 2
       AND coalesce(expected_rows = count(*), true))
SELECT savings_status, employment_duration, count(*) AS applicants, count(*) FILTER (credit_risk = 2) AS bad_risk_count,
       (20000 * bad_risk_count + applicants) // (2 * applicants) / 100 AS bad_risk_percent,
       avg(credit_amount) AS average_credit_amount, avg(duration_months) AS average_duration_months
FROM sound JOIN accepted USING (file_id) GROUP BY savings_status, employment_duration
"""
