WITH /*include:line_rows*/
SELECT item_id, count(*) AS events, count(*) FILTER (lower(trim(behavior, ' ')) = 'view') AS views,
       count(*) FILTER (lower(trim(behavior, ' ')) = 'buy') AS buys
FROM valid_behaviors GROUP BY item_id
