WITH sold AS (
    SELECT region_id, branch_id, product_id, sum(amount) AS amount
    FROM $sale_lines
    JOIN retail_branches USING (branch_id)
    GROUP BY ALL
), candidates AS (
    SELECT b.branch_id, product_id, sum(amount)::DECIMAL(20, 2) AS region_revenue,
           count(*) AS selling_branches
    FROM retail_branches b
    JOIN sold s ON s.region_id = b.region_id
    GROUP BY b.branch_id, product_id
    HAVING bool_and(s.branch_id <> b.branch_id)
)
SELECT branch_id, product_id, (row_number() OVER best_first)::INT AS gap_rank,
       region_revenue, selling_branches
FROM candidates
WINDOW best_first AS (PARTITION BY branch_id ORDER BY region_revenue DESC, product_id)
QUALIFY gap_rank <= 20
