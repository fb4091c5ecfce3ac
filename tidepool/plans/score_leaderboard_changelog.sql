WITH /*include:score_rows*/,
snapshot_rows AS (
    SELECT after.gender AS gender, after.name AS name, after.score AS score
    FROM exam_events WHERE op = 'r'
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY pos DESC) = 1
),
old_board AS (
    SELECT gender, name, CAST(total AS DOUBLE) AS sum_score, rn FROM (
        SELECT gender, name, total,
               row_number() OVER (PARTITION BY gender ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS rn
        FROM (SELECT gender, name, sum(CAST(score AS DECIMAL(18, 6))) AS total
              FROM snapshot_rows GROUP BY gender, name)) WHERE rn <= 2
),
new_board AS (SELECT gender, name, sum_score, rn FROM ranked WHERE rn <= 2)
SELECT CASE WHEN o.rn IS NULL THEN 'c' WHEN n.rn IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN n.rn IS NULL THEN o.gender ELSE n.gender END AS gender,
       CASE WHEN n.rn IS NULL THEN o.name ELSE n.name END AS name,
       CASE WHEN n.rn IS NULL THEN o.sum_score ELSE n.sum_score END AS sum_score,
       CASE WHEN n.rn IS NULL THEN o.rn ELSE n.rn END AS rn
FROM old_board o FULL OUTER JOIN new_board n ON o.gender IS NOT DISTINCT FROM n.gender AND o.rn = n.rn
WHERE o.rn IS NULL OR n.rn IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.sum_score IS DISTINCT FROM n.sum_score
