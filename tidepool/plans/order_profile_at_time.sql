WITH /*include:order_rows*/,
profiles AS (
    SELECT CAST(json_extract(decode(key), '$.user_id') AS BIGINT)::VARCHAR AS user_id, "offset" AS o,
           CAST("timestamp" AS TIMESTAMP) AS sent,
           json_transform(replace(replace(replace(decode(value), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
               '{"user_name":"VARCHAR","item_id":"BIGINT","behavior":"VARCHAR"}') AS r
    FROM profile_topic
),
matched AS (
    SELECT o."partition", o."offset", p.r
    FROM orders o JOIN profiles p ON o.user_id = p.user_id AND p.sent <= o.log_ts
    QUALIFY row_number() OVER (PARTITION BY o."partition", o."offset" ORDER BY p.sent DESC, p.o DESC) = 1
)
SELECT o."partition", o."offset", o.user_id, o.order_amount, o.log_ts, m.r.user_name, m.r.item_id, m.r.behavior
FROM orders o LEFT JOIN matched m USING ("partition", "offset")
