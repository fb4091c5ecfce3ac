WITH /*include:score_rows*/
SELECT after.id AS id, after.name AS name, after.gender AS gender, after.score AS score
FROM exam_events WHERE ts <= TIMESTAMP '2026-03-03 00:00:00'
QUALIFY row_number() OVER (PARTITION BY k ORDER BY pos DESC) = 1 AND op <> 'd'
