SELECT customer_id, count(DISTINCT order_id) AS waiting_orders, min(sent_at) AS waiting_since,
       resolved_at
FROM incoming_orders
ANTI JOIN retail_customers USING (customer_id)
LEFT JOIN (
    SELECT customer_id, min(sent_at) AS resolved_at FROM incoming_customers GROUP BY ALL
) USING (customer_id)
WHERE customer_id IS NOT NULL AND (resolved_at IS NULL OR resolved_at > sent_at)
GROUP BY ALL
