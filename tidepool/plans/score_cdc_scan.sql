WITH /*include:score_rows*/
SELECT pos, op, before, after, ts FROM exam_events
