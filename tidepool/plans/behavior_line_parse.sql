WITH /*include:line_rows*/
SELECT seq, user_id, item_id, behavior FROM valid_behaviors
