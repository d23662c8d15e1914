"""DuckDB SQL fragments shared by the ``*_sql`` modules, mostly lists of common table expressions (CTEs)."""

from tabrisk.credit import (
    CATEGORICAL_COLUMNS,
    CREDIT_COLUMNS,
    FORBIDDEN_PREDICTORS,
    NUMERIC_COLUMNS,
    PREDICTORS,
)


def list_literal_sql(values) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def unpivot_sql(
    table: str, columns, value_template: str = "{0}", keep: str = ""
) -> str:
    """Build a query that unpivots ``columns`` into ``feature`` and ``value`` rows, retaining the ``keep`` columns."""
    value_exprs = ", ".join(value_template.format(name) for name in columns)
    unnest_exprs = f"unnest({list_literal_sql(columns)}) AS feature, unnest([{value_exprs}]) AS value"
    return f"SELECT {keep and keep + ','} {unnest_exprs} FROM {table}"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of counts rounded half up, or 0 if the denominator is zero."""
    scaled_ratio = f"({2 * 10**digits} * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"coalesce({scaled_ratio} / 1e{digits}, 0)"


def band(probability: str) -> str:
    """Build a CASE expression that maps a probability to its risk band."""
    score = f"100 * {probability}"
    return f"CASE WHEN {score} < 30 THEN 'LOW' WHEN {score} < 60 THEN 'MODERATE' WHEN {score} >= 60 THEN 'HIGH' END"


ACTION_EXPR = """CASE risk_band WHEN 'LOW' THEN 'Lower Predicted Risk' WHEN 'MODERATE' THEN 'Manual Review Suggested'
    ELSE 'Higher Predicted Risk' END"""

LABELLED_CTE = """labelled AS (
    SELECT *, if(credit_risk = 2, 'bad', 'good') AS credit_risk_label, (credit_risk - 1)::INT AS is_bad_risk
    FROM applicants WHERE credit_risk IN (1, 2))"""

FINITE_BILLS_CTE = """finite_bills AS (
    SELECT * REPLACE (if(isfinite(total_bill), total_bill, NULL) AS total_bill, if(isfinite(tip), tip, NULL) AS tip)
    FROM bills)"""

_FIELD_NUMBERS = {name: number for number, name in enumerate(CREDIT_COLUMNS, 1)}
_NUMERIC_FIELD_NUMBERS = [
    number for name, number in _FIELD_NUMBERS.items() if name not in CATEGORICAL_COLUMNS
]
_PARSED_FIELD_EXPRS = ", ".join(
    f"try_cast(nullif(fields[{number}], 'NA') AS {'VARCHAR' if name in CATEGORICAL_COLUMNS else 'DOUBLE'}) AS {name}"
    for name, number in _FIELD_NUMBERS.items()
)
_VALID_RECORD_PREDICATE = " AND ".join(
    [
        f"{name} IN (SELECT code FROM codebook WHERE feature = '{name}')"
        for name in CATEGORICAL_COLUMNS
    ]
    + [f"{name} > 0 AND {name} = floor({name})" for name in NUMERIC_COLUMNS]
)

RAW_RECORDS_CTE = rf"""split_lines AS (SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\r]+') AS fields
    FROM raw_lines),
parsed AS MATERIALIZED (
    SELECT file_id, line_no, {_PARSED_FIELD_EXPRS} FROM split_lines
    WHERE len(fields) = 21
      AND list_bool_and([regexp_full_match(fields[i], 'NA|[+-]?[0-9]{{1,9}}(\.[0-9]{{1,6}})?') FOR i IN {_NUMERIC_FIELD_NUMBERS}])),
sound AS MATERIALIZED (SELECT * FROM parsed WHERE credit_risk IN (1, 2) AND {_VALID_RECORD_PREDICATE})"""

FORBIDDEN_PREDICTORS_SQL = list_literal_sql(FORBIDDEN_PREDICTORS)


def validate_cells_sql(cte_name: str, cells_table: str) -> str:
    """Build a CTE that trims and validates form cells (id, feature, value), with an error ``message`` on failure."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT id, feature, field_no, value, caption || CASE
        WHEN coalesce(value, '') = '' THEN ' is required'
        WHEN kind = 'coded' THEN if(meaning IS NULL, ' contains an invalid category', NULL)
        WHEN NOT regexp_full_match(value, '[+-]?[0-9]+') THEN ' must be a whole number'
        WHEN NOT coalesce(try_cast(value AS DOUBLE) BETWEEN min_value AND max_value, false)
            THEN ' must be between ' || min_value || ' and ' || max_value END AS message
    FROM (SELECT id, feature, {trim_sql("value")} AS value FROM {cells_table})
    JOIN field_specs USING (feature)
    LEFT JOIN (SELECT feature, code AS value, meaning FROM codebook) USING (feature, value))"""


FORMS_CTE = f"""forms AS (SELECT DISTINCT submission_id AS id, * FROM submissions),
sent_cells AS ({unpivot_sql("forms", PREDICTORS, keep="id")}),
{validate_cells_sql("form_cells", "sent_cells")},
verdicts AS MATERIALIZED (
    SELECT id, session_id, submitted_at,
           if(list_has_any(extra_fields, {FORBIDDEN_PREDICTORS_SQL}), 'Identifier and target-derived fields are not accepted',
               messages) AS errors
    FROM forms
    JOIN (SELECT id, string_agg(message, '; ' ORDER BY field_no) AS messages FROM form_cells GROUP BY id) USING (id))"""

VALID_FORM_CELLS_CTE = "cells AS (SELECT id, feature, value FROM form_cells JOIN verdicts USING (id) WHERE errors IS NULL)"
APPLICANT_CELLS_CTE = f"cells AS ({unpivot_sql('applicants', PREDICTORS, '{0}::VARCHAR', keep='applicant_id AS id')})"

# Encode cells (id, feature, value) as model inputs and score them. Each leaf's path is derived from its node number.
SCORES_CTE = """inputs AS MATERIALIZED (
    SELECT id, feature, code, if(code = '', feature, feature || '_' || code) AS input_name,
           coalesce(value, fill_value) AS filled,
           if(code = '', try_cast(filled AS DOUBLE), (filled = code)::DOUBLE) AS x
    FROM cells
    JOIN (SELECT unnest(features, recursive := true) FROM saved_model) USING (feature)
    JOIN (SELECT DISTINCT feature, code FROM tree_nodes WHERE NOT is_leaf) USING (feature)),
paths AS MATERIALIZED (
    SELECT leaf.tree_id, leaf.node_no, leaf.leaf_value,
           if(test.code = '', test.feature, test.feature || '_' || test.code) AS input_name,
           max(if(step.node_no % 2 = 1, test.cut, '-inf')) AS above,
           min(if(step.node_no % 2 = 0, test.cut, 'inf')) AS at_most,
           product(step.cover / test.cover) AS z
    FROM (SELECT *, unnest(range(length(bin(node_no)) - 1)) AS up FROM tree_nodes WHERE is_leaf) leaf
    JOIN tree_nodes step ON step.tree_id = leaf.tree_id AND step.node_no = leaf.node_no >> up
    JOIN tree_nodes test ON test.tree_id = leaf.tree_id AND test.node_no = step.node_no >> 1
    GROUP BY ALL),
leaves AS MATERIALIZED (
    SELECT leaf_value, list({'at': at_no, 'above': above, 'at_most': at_most, 'z': z}) AS path
    FROM (SELECT *, dense_rank() OVER (ORDER BY input_name) AS at_no FROM paths) GROUP BY tree_id, node_no, leaf_value),
vectors AS MATERIALIZED (SELECT id, list(x ORDER BY input_name) AS xs FROM inputs GROUP BY id),
visits AS NOT MATERIALIZED (
    SELECT id, leaf_value, a.at AS at1, b.at AS at2, c.at AS at3, a.z AS z1, coalesce(b.z, 1) AS z2,
           coalesce(c.z, 1) AS z3,
           (xs[a.at] > a.above AND xs[a.at] <= a.at_most)::DOUBLE AS o1,
           coalesce(xs[b.at] > b.above AND xs[b.at] <= b.at_most, true)::DOUBLE AS o2,
           coalesce(xs[c.at] > c.above AND xs[c.at] <= c.at_most, true)::DOUBLE AS o3
    FROM vectors, (SELECT leaf_value, path[1] AS a, path[2] AS b, path[3] AS c FROM leaves)),
constant_margin AS (
    SELECT base_margin + (SELECT coalesce(sum(leaf_value), 0) FROM tree_nodes WHERE node_no = 1) FROM saved_model),
scores AS MATERIALIZED (
    SELECT id, 1 / (1 + exp(-(FROM constant_margin) - sum(leaf_value * o1 * o2 * o3))) AS p,
           (SELECT threshold FROM saved_model) AS threshold
    FROM visits GROUP BY id)"""


def _shapley_term_sql(position: int, other_a: int, other_b: int) -> str:
    """Build SQL for a leaf's contribution to one input's Shapley value, unrolled for paths with up to three inputs."""
    coalition_weight = f"(o{other_a} * o{other_b} + z{other_a} * z{other_b}) / 3 + (o{other_a} * z{other_b} + z{other_a} * o{other_b}) / 6"
    return f"SELECT id, at{position} AS at_no, leaf_value * (o{position} - z{position}) * ({coalition_weight}) AS part FROM visits"


CONTRIBUTIONS_CTE = f"""contributions AS MATERIALIZED (
    SELECT id, input_name, contribution
    FROM (SELECT id, at_no, sum(part) AS contribution
          FROM ({_shapley_term_sql(1, 2, 3)} UNION ALL {_shapley_term_sql(2, 1, 3)} UNION ALL {_shapley_term_sql(3, 1, 2)})
              GROUP BY ALL)
    JOIN (SELECT DISTINCT input_name, dense_rank() OVER (ORDER BY input_name) AS at_no FROM paths) USING (at_no)),
factors AS (
    SELECT id,
           coalesce(list(input_name ORDER BY contribution DESC, input_name) FILTER (contribution > 1e-8), []) AS risk,
           coalesce(list(input_name ORDER BY contribution, input_name) FILTER (contribution < -1e-8), []) AS protective
    FROM contributions GROUP BY id)"""
