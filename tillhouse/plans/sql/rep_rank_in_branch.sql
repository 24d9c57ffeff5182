WITH reps AS (
    SELECT s.branch_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
           e.employee_id, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM $sale_lines s
    LEFT JOIN retail_employees e ON e.employee_id = s.employee_id
    GROUP BY ALL
), branches AS (
    SELECT branch_id, year, quarter, sum(revenue) AS branch_revenue FROM reps GROUP BY ALL
)
SELECT branch_id, year, quarter, employee_id, revenue,
       (rank() OVER (PARTITION BY branch_id, year, quarter ORDER BY revenue DESC))::INT
           AS revenue_rank,
       revenue / nullif(branch_revenue, 0) AS branch_share
FROM reps
JOIN branches USING (branch_id, year, quarter)
WHERE employee_id IS NOT NULL
