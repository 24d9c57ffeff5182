SELECT region_name, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM $selling_branches
GROUP BY ALL
ORDER BY 2 DESC, 1
