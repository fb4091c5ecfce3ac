SELECT count(*) AS counter, 2 * count(*) AS gauge FROM text_lines
