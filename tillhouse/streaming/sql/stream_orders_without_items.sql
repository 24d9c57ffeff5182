SELECT DISTINCT order_id, branch_id, sent_at
FROM incoming_orders o
WHERE NOT EXISTS (
    SELECT 1
    FROM incoming_order_items i
    WHERE i.order_id = o.order_id
      AND i.sent_at BETWEEN o.sent_at - INTERVAL 1 HOUR AND o.sent_at + INTERVAL 1 HOUR
)
