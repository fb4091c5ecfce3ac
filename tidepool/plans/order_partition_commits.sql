WITH /*include:order_rows*/,
landed AS (SELECT strftime(log_ts, '%Y-%m-%d') AS dt, strftime(log_ts, '%H') AS hr FROM orders),
wm AS (SELECT max(log_ts) - INTERVAL 5 SECOND AS w FROM orders)
SELECT dt, hr, count(*) AS row_count,
       coalesce(any_value(wm.w) > CAST(dt || ' ' || hr || ':00:00' AS TIMESTAMP) + INTERVAL 5 SECOND, false)
           AS committed
FROM landed, wm GROUP BY dt, hr
