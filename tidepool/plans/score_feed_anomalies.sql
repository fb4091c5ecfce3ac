WITH /*include:score_rows*/,
keyed AS (SELECT *, coalesce(after.id, before.id) AS hk FROM exam_events),
hist AS (
    SELECT pos, hk AS k, op, before,
           lag(op) OVER w AS prev_op, lag(after) OVER w AS prev_after
    FROM keyed WINDOW w AS (PARTITION BY hk ORDER BY pos)
),
flagged AS (
    SELECT pos, k AS id, op,
           CASE WHEN op IN ('r', 'c') AND prev_op IS NOT NULL AND prev_op <> 'd' THEN 'insert_existing'
                WHEN op IN ('u', 'd') AND (prev_op IS NULL OR prev_op = 'd') THEN 'missing_row'
                WHEN op = 'u' AND before IS NULL THEN 'no_before'
                WHEN op IN ('u', 'd') AND before IS NOT NULL AND before.id IS NOT NULL
                     AND before.name IS NULL AND before.gender IS NULL AND before.score IS NULL
                     THEN 'partial_before'
                WHEN op IN ('u', 'd') AND before IS NOT NULL AND before IS DISTINCT FROM prev_after
                     THEN 'before_mismatch' END AS problem
    FROM hist
)
SELECT pos, id, op, problem FROM flagged WHERE problem IS NOT NULL
