WITH /*include:order_rows*/,
channels AS (
    SELECT o.*, CASE json_type(d.t, '$.channel') WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
                ELSE json_extract_string(d.t, '$.channel') END AS channel
    FROM orders o JOIN order_obj d USING ("partition", "offset")
)
SELECT channel, strftime(log_ts, '%Y-%m-%d') AS dt, strftime(log_ts, '%H') AS hr,
       count(*) AS orders, sum(order_amount) AS amount_sum
FROM channels GROUP BY ALL
