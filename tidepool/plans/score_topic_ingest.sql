WITH /*include:change_rows*/
SELECT pos, op, before, after, ts FROM score_event
