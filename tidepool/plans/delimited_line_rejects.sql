WITH /*include:line_rows*/
SELECT 'user' AS source, seq, line, reason FROM users WHERE reason IS NOT NULL
UNION ALL
SELECT 'behavior' AS source, seq, line, reason FROM behaviors WHERE reason IS NOT NULL
