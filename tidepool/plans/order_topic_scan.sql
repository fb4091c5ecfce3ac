SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM order_topic
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
