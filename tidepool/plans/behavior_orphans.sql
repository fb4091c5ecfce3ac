WITH /*include:line_rows*/
SELECT user_id, count(*) AS behavior_lines, min(seq) AS first_seq, max(seq) AS last_seq
FROM valid_behaviors b
WHERE NOT EXISTS (SELECT 1 FROM valid_users u WHERE u.user_id = b.user_id)
GROUP BY user_id
