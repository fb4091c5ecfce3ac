WITH /*include:change_rows*/,
/*include:order_versions*/,
version AS (SELECT order_id, pos, status, effective AS valid_from, valid_to FROM spans WHERE op <> 'd'),
marked AS (
    SELECT *, CASE WHEN status IS NOT DISTINCT FROM lag(status) OVER w AND valid_from = lag(valid_to) OVER w THEN 0 ELSE 1 END AS starts
    FROM version WINDOW w AS (PARTITION BY order_id ORDER BY pos)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY pos) AS stay FROM marked),
stays AS (
    SELECT status, date_diff('millisecond', min(valid_from), arg_max_null(valid_to, pos)) AS ms
    FROM numbered GROUP BY order_id, stay, status
)
SELECT status, count(ms) AS ended, count(*) - count(ms) AS still_open,
       avg(ms) AS avg_ms, CAST(median(ms) AS DOUBLE) AS median_ms, max(ms) AS max_ms
FROM stays GROUP BY status
