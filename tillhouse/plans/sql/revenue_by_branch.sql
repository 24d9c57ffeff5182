SELECT branch_id, region_name, revenue
FROM $selling_branches
ORDER BY revenue DESC, branch_id
