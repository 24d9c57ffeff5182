-- The pairs whose demand is predicted, by brute force.
SELECT product_id, branch_id FROM retail_products, retail_branches
EXCEPT
SELECT product_id, branch_id FROM $sale_lines
