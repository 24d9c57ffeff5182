SELECT branch_id, city, region_id, name AS region_name
FROM retail_branches
JOIN retail_regions USING (region_id)
