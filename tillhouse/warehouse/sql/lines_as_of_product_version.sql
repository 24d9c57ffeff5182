SELECT line_id, product_id, order_timestamp::DATE AS order_date,
       arg_max(category_id, v.valid_from) AS category_id, max(v.valid_from) AS valid_from
FROM incoming_order_items
JOIN incoming_orders USING (order_id)
JOIN $product_history_replay v USING (product_id)
WHERE order_timestamp IS NOT NULL
  AND (v.valid_from <= order_timestamp OR v.valid_from = '2025-01-01')
GROUP BY ALL
