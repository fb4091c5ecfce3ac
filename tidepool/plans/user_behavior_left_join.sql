WITH /*include:line_rows*/
SELECT u.seq AS user_seq, u.user_id, u.user_name, b.seq AS behavior_seq, b.item_id, b.behavior
FROM valid_users u LEFT JOIN valid_behaviors b ON u.user_id = b.user_id
