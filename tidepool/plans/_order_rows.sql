order_rec AS (
    SELECT * FROM order_topic
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
order_doc AS (
    SELECT "partition", "offset", value, try(decode(value)) AS t FROM order_rec
),
order_obj AS (
    SELECT "partition", "offset", t,
           json_type(t, '$.user_id') AS tu, json_type(t, '$.order_amount') AS ta,
           json_type(t, '$.log_ts') AS tl,
           json_extract_string(t, '$.order_amount') AS sa,
           json_extract_string(t, '$.log_ts') AS sl
    FROM order_doc
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
orders AS (
    SELECT "partition", "offset",
           CASE WHEN tu = 'VARCHAR' THEN json_extract_string(t, '$.user_id')
                WHEN tu IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'BOOLEAN')
                THEN json_extract(t, '$.user_id')::VARCHAR END AS user_id,
           CASE WHEN ta IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')
                THEN json_extract(t, '$.order_amount')::DOUBLE
                WHEN ta = 'VARCHAR' AND regexp_full_match(sa, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(sa AS DOUBLE) END AS order_amount,
           CASE WHEN tl = 'VARCHAR'
                 AND regexp_full_match(sl, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
                THEN TRY_CAST(substr(replace(sl, 'T', ' '), 1, 23) AS TIMESTAMP) END AS log_ts
    FROM order_obj
)
