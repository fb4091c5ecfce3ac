WITH /*include:order_rows*/,
marked AS (
    SELECT "partition", "offset", user_id, log_ts,
           max(log_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
    FROM orders WHERE log_ts IS NOT NULL
)
SELECT "partition", "offset", user_id, log_ts, watermark,
       date_diff('millisecond', log_ts, watermark) AS lateness_ms
FROM marked WHERE log_ts < watermark
