WITH spoiled AS (
    SELECT order_id
    FROM incoming_order_items
    WHERE (product_id IN (SELECT product_id FROM retail_products)
           AND quantity > 0 AND unit_price > 0 AND unit_price < 100000000) IS NOT TRUE
), judged AS (
    SELECT order_id,
           CASE WHEN status = 'present' THEN status
                WHEN status <> 'accepted' THEN 'bad_order'
                WHEN order_id IN (SELECT order_id FROM spoiled) THEN 'bad_line'
                ELSE 'inserted' END AS status
    FROM $stream_order_intake
), stored AS (
    SELECT order_id, quantity * unit_price::DECIMAL(20, 2) AS amount
    FROM $order_items_insert_ignore
    JOIN judged USING (order_id)
    WHERE line_id IS NOT NULL AND status = 'inserted'
)
SELECT order_id, status, count(amount) AS lines_stored,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_stored
FROM judged
LEFT JOIN stored USING (order_id)
GROUP BY ALL
