WITH /*include:score_rows*/
SELECT gender, name, CAST(total AS DOUBLE) AS sum_score, row_count FROM totals
