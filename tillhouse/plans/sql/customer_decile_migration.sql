WITH yearly AS (
    SELECT customer_id, year(order_date) AS year, sum(amount) AS revenue
    FROM $sold_orders
    GROUP BY ALL
), ranked AS (
    SELECT *, (ntile(10) OVER (PARTITION BY year ORDER BY revenue DESC, customer_id))::INT AS decile
    FROM yearly
)
SELECT earlier.decile AS from_decile, later.decile AS to_decile, count(*) AS customers,
       coalesce(sum(earlier.revenue), 0)::DECIMAL(20, 2) AS from_revenue,
       coalesce(sum(later.revenue), 0)::DECIMAL(20, 2) AS to_revenue
FROM (SELECT * FROM ranked WHERE year = 2023) earlier
FULL JOIN (SELECT * FROM ranked WHERE year = 2024) later USING (customer_id)
GROUP BY ALL
