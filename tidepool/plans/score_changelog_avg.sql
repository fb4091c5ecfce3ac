WITH /*include:score_rows*/
SELECT gender, CAST(sum(CAST(score AS DECIMAL(18, 6))) AS DOUBLE) / count(score) AS avg_score,
       count(*) AS row_count, count(score) AS score_count
FROM current_rows GROUP BY gender
