SELECT branch_id, count(*) AS headcount,
       string_agg(employee_id, ',' ORDER BY employee_id) AS employee_ids
FROM retail_employees
GROUP BY ALL
