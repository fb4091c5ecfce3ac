WITH /*include:order_rows*/
SELECT max(log_ts) AS max_log_ts, max(log_ts) - INTERVAL 5 SECOND AS watermark,
       count(*) AS accepted_rows, count(*) FILTER (WHERE log_ts IS NULL) AS rows_without_time
FROM orders
