WITH sold AS (
    SELECT branch_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
           product_id, name AS product_name,
           sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM $sale_lines
    JOIN retail_products USING (product_id)
    GROUP BY ALL
)
SELECT branch_id, year, quarter, (row_number() OVER best_first)::INT AS revenue_rank,
       product_id, product_name, units, revenue
FROM sold
WINDOW best_first AS (PARTITION BY branch_id, year, quarter ORDER BY revenue DESC, product_id)
QUALIFY revenue_rank <= 10
