WITH /*include:order_rows*/
SELECT r."partition", r."offset", r.value
FROM order_rec r ANTI JOIN orders o ON r."partition" = o."partition" AND r."offset" = o."offset"
