SELECT product_id, count(*) AS lines
FROM retail_order_items
GROUP BY ALL
