WITH /*include:score_rows*/
SELECT gender, name, sum_score, rn FROM ranked
