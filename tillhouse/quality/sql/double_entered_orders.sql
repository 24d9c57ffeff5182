WITH baskets AS (
    SELECT order_id, customer_id, branch_id, order_timestamp,
           list_sort(list((product_id, quantity, unit_price))) AS basket,
           sum(amount)::DECIMAL(20, 2) AS order_total
    FROM $sale_lines
    GROUP BY ALL
)
SELECT order_id, lag(order_id) OVER alike AS earlier_order_id, customer_id, branch_id, order_total
FROM baskets
WINDOW alike AS (PARTITION BY customer_id, branch_id, basket ORDER BY order_timestamp, order_id)
QUALIFY order_timestamp <= lag(order_timestamp) OVER alike + INTERVAL 120 SECONDS
