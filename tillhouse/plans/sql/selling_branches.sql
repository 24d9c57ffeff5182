SELECT b.*, sum(amount)::DECIMAL(20, 2) AS revenue
FROM $branches_with_region b
JOIN $sale_lines s ON s.branch_id = b.branch_id
GROUP BY ALL
