WITH /*include:line_rows*/,
last_user AS (SELECT user_id, arg_max(user_name, seq) AS user_name FROM valid_users GROUP BY user_id),
last_behavior AS (SELECT user_id, arg_max(item_id, seq) AS item_id, arg_max(behavior, seq) AS behavior
                  FROM valid_behaviors GROUP BY user_id)
SELECT u.user_id, u.user_name, b.item_id, b.behavior
FROM last_user u LEFT JOIN last_behavior b USING (user_id)
