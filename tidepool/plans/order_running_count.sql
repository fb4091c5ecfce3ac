WITH /*include:order_rows*/
SELECT user_id, count(user_id) AS order_count FROM orders GROUP BY user_id
