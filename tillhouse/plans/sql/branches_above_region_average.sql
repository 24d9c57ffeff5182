SELECT branch_id, city, region_name, revenue, avg(revenue) OVER region AS region_average
FROM $selling_branches
WINDOW region AS (PARTITION BY region_id)
QUALIFY revenue * count(*) OVER region > sum(revenue) OVER region
