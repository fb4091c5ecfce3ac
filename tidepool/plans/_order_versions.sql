timed AS (
    SELECT *, max(ts) OVER (PARTITION BY order_id ORDER BY pos) AS effective,
           lag(op) OVER w AS old_op, lag(user_id) OVER w AS old_user, lag(amount) OVER w AS old_amount, lag(status) OVER w AS old_status
    FROM order_event WINDOW w AS (PARTITION BY order_id ORDER BY pos)
),
steps AS (
    SELECT * FROM timed
    WHERE op = 'd' OR old_op IS NULL OR old_op = 'd' OR user_id IS DISTINCT FROM old_user
       OR amount IS DISTINCT FROM old_amount OR status IS DISTINCT FROM old_status
),
spans AS (SELECT *, lead(effective) OVER (PARTITION BY order_id ORDER BY pos) AS valid_to FROM steps)
