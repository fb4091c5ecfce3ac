WITH /*include:order_rows*/,
counts AS (SELECT user_id, count(*) AS order_count FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT row_number() OVER (ORDER BY order_count DESC, user_id) AS rank, user_id, order_count
FROM counts ORDER BY order_count DESC, user_id LIMIT 10
