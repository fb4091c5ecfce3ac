WITH /*include:score_rows*/,
days AS (
    SELECT CAST(range AS DATE) AS day FROM range(
        (SELECT CAST(min(ts) AS DATE) FROM exam_events),
        (SELECT CAST(max(ts) AS DATE) FROM exam_events) + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
day_rows AS (
    SELECT d.day, e.after.gender AS gender, e.after.name AS name, e.after.score AS score
    FROM days d JOIN exam_events e ON e.ts < d.day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY d.day, e.k ORDER BY e.pos DESC) = 1 AND e.op <> 'd'
),
day_totals AS (
    SELECT day, gender, name, sum(CAST(score AS DECIMAL(18, 6))) AS total FROM day_rows GROUP BY ALL
)
SELECT day, gender, name, CAST(total AS DOUBLE) AS sum_score, rn FROM (
    SELECT *, row_number() OVER (PARTITION BY day, gender ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM day_totals) WHERE rn <= 2
