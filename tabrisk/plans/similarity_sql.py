"""DuckDB SQL equivalents of the queries in :mod:`tabrisk.plans.similarity` (brute force, for small datasets only)."""

NEIGHBOR_VOTES = """
WITH points AS (
    SELECT applicant_id, duration_months AS x, credit_amount AS y, age_years AS z,
           CASE credit_risk WHEN 1 THEN 0 WHEN 2 THEN 1 END AS is_bad_risk
    FROM applicants WHERE x + y + z IS NOT NULL),
nearest AS (
    SELECT a.applicant_id,
           min({'square': pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2),
                'id': b.applicant_id, 'bad': b.is_bad_risk}, 3) AS best
    FROM points a JOIN points b ON a.applicant_id != b.applicant_id AND b.is_bad_risk IS NOT NULL GROUP BY ALL)
SELECT applicant_id, coalesce([each.id FOR each IN best], []) AS neighbor_ids,
       sqrt(best[-1].square) AS farthest_distance,
       (2 * list_sum([each.bad FOR each IN best]) > len(best))::INT AS predicted_bad_risk, is_bad_risk
FROM points LEFT JOIN nearest USING (applicant_id)
"""

VECTOR_NEIGHBORS = """
WITH cells AS (
    SELECT vec_id, label, unnest(embedding)::DOUBLE AS value, unnest(range(64)) AS axis FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
means AS (SELECT label, axis, avg(value) AS centre FROM cells WHERE label IS NOT NULL GROUP BY ALL),
gaps AS (SELECT means.label, vec_id, abs(value - centre) AS gap, unnest([1, 2, 3]) AS p
    FROM means JOIN cells USING (axis)),
distances AS (SELECT label, vec_id, p, pow(sum(pow(gap, p)), 1 / p) AS distance FROM gaps GROUP BY label, vec_id, p)
SELECT label, ['manhattan', 'euclidean', 'minkowski3'][p] AS metric,
       row_number() OVER (PARTITION BY label, p ORDER BY round(distance, 9), vec_id)::INT AS place,
       vec_id, distance, 1 / (1 + distance) AS similarity
FROM distances QUALIFY place <= 5
"""

MISTYPED_CARDS = """
WITH cards AS (SELECT card_ref, count(*) AS bills FROM bills WHERE card_ref != '' GROUP BY card_ref)
SELECT a.card_ref AS card_a, b.card_ref AS card_b,
       len([i FOR i IN range(1, length(a.card_ref) + 1) IF a.card_ref[i] != b.card_ref[i]])::INT AS distance,
       a.bills AS bills_a, b.bills AS bills_b
FROM cards a JOIN cards b ON length(a.card_ref) = length(b.card_ref) AND a.card_ref < b.card_ref
WHERE distance <= 2
"""
