change_text AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM change_topic
),
change_doc AS (
    SELECT "partition", "offset", t, json_extract_string(t, '$.op') AS op,
           json_extract_string(t, '$.source.db') AS db, json_extract_string(t, '$.source.table') AS tbl,
           TRY_CAST(json_extract_string(t, '$.source.pos') AS BIGINT) AS pos,
           make_timestamp(TRY_CAST(json_extract_string(t, '$.source.ts_ms') AS BIGINT) * 1000) AS ts
    FROM change_text WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
change_event AS (
    SELECT * FROM change_doc
    WHERE op IN ('r', 'c', 'u', 'd') AND pos IS NOT NULL AND ts IS NOT NULL
),
score_image AS (
    SELECT pos, op, ts, "partition", "offset",
           json_transform(json_extract(t, '$.before'),
               '{"id":"INTEGER","name":"VARCHAR","gender":"VARCHAR","score":"DOUBLE"}') AS before,
           json_transform(json_extract(t, '$.after'),
               '{"id":"INTEGER","name":"VARCHAR","gender":"VARCHAR","score":"DOUBLE"}') AS after
    FROM change_event WHERE db = 'school' AND tbl = 'exam_score'
),
score_event AS (
    SELECT * FROM score_image WHERE (CASE WHEN op = 'd' THEN before.id ELSE after.id END) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pos ORDER BY "partition", "offset") = 1
),
order_image AS (
    SELECT pos, op, ts, "partition", "offset",
           json_transform(json_extract(t, CASE WHEN op = 'd' THEN '$.before' ELSE '$.after' END),
               '{"order_id":"BIGINT","user_id":"BIGINT","amount":"DOUBLE","status":"VARCHAR"}') AS img
    FROM change_event WHERE db = 'shop' AND tbl = 'customer_order'
),
order_event AS (
    SELECT pos, op, ts, img.order_id AS order_id, img.user_id AS user_id, img.amount AS amount, img.status AS status
    FROM order_image WHERE img.order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pos ORDER BY "partition", "offset") = 1
)
