WITH /*include:order_rows*/
SELECT user_id, strftime(log_ts, '%Y-%m-%d') AS dt, count(*) AS order_count,
       sum(order_amount) AS amount_sum
FROM orders GROUP BY ALL
