user_parts AS (
    SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_lines
),
users AS (
    SELECT seq, TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS user_name,
           CASE WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false)
                     OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'not_an_integer'
                WHEN len(f) < 2 THEN 'too_few_fields' END AS reason, line
    FROM user_parts
),
behavior_parts AS (
    SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
behaviors AS (
    SELECT seq, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           f[3] AS behavior,
           CASE WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false)
                     OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'not_an_integer'
                WHEN len(f) < 2 THEN 'too_few_fields'
                WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+'), false)
                     OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'not_an_integer'
                WHEN len(f) < 3 THEN 'too_few_fields' END AS reason, line
    FROM behavior_parts
),
valid_users AS (SELECT seq, user_id, user_name FROM users WHERE reason IS NULL),
valid_behaviors AS (SELECT seq, user_id, item_id, behavior FROM behaviors WHERE reason IS NULL)
