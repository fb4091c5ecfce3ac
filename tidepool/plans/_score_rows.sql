exam_events AS (
    SELECT pos, op, before, after, timezone('UTC', ts) AS ts,
           CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k
    FROM score_feed WHERE db = 'school' AND tbl = 'exam_score'
    QUALIFY row_number() OVER (PARTITION BY pos) = 1
),
current_rows AS (
    SELECT after.id AS id, after.name AS name, after.gender AS gender, after.score AS score
    FROM exam_events
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY pos DESC) = 1 AND op <> 'd'
),
totals AS (
    SELECT gender, name, sum(CAST(score AS DECIMAL(18, 6))) AS total, count(*) AS row_count
    FROM current_rows GROUP BY gender, name
),
ranked AS (
    SELECT gender, name, CAST(total AS DOUBLE) AS sum_score,
           row_number() OVER (PARTITION BY gender ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM totals
)
