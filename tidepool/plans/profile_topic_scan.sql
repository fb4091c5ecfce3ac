WITH keyed AS (
    SELECT CAST(json_extract(decode(key), '$.user_id') AS BIGINT) AS user_id, value, "offset"
    FROM profile_topic
),
last AS (
    SELECT user_id, value FROM keyed WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC) = 1
),
doc AS (
    -- Raw tabs, newlines and carriage returns inside strings are escaped before parsing.
    SELECT user_id, replace(replace(replace(decode(value), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') AS v
    FROM last WHERE value IS NOT NULL
)
SELECT user_id, json_extract_string(v, '$.user_name') AS user_name,
       CAST(json_extract(v, '$.item_id') AS BIGINT) AS item_id,
       json_extract_string(v, '$.behavior') AS behavior
FROM doc
