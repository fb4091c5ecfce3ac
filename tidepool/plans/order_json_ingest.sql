WITH /*include:order_rows*/
SELECT "partition", "offset", user_id, order_amount, log_ts FROM orders
