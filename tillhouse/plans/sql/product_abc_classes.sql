WITH catalogue AS (
    SELECT product_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM retail_products
    LEFT JOIN $sale_lines USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue
    FROM catalogue
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT *,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
