WITH /*include:order_rows*/
SELECT strftime(log_ts, '%Y-%m-%d') AS dt, strftime(log_ts, '%H') AS hr,
       count(*) AS orders, count(DISTINCT user_id) AS users, sum(order_amount) AS amount_sum
FROM orders GROUP BY ALL
