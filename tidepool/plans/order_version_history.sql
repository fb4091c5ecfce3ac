WITH /*include:change_rows*/,
/*include:order_versions*/
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS version,
       user_id, amount, status, effective AS valid_from, valid_to
FROM spans WHERE op <> 'd'
