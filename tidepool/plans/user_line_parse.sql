WITH /*include:line_rows*/
SELECT seq, user_id, user_name FROM valid_users
