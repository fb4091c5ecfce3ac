WITH /*include:score_rows*/
SELECT id, name, gender, score FROM current_rows
