WITH /*include:change_rows*/,
seen AS (
    SELECT ts, max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM score_event
),
lags AS (SELECT ts, greatest(coalesce(date_diff('millisecond', ts, latest), 0), 0) AS lag FROM seen)
SELECT date_trunc('hour', ts) AS hour, count(*) AS events, count(*) FILTER (lag > 0) AS late_events, max(lag) AS max_lag_ms
FROM lags GROUP BY ALL
