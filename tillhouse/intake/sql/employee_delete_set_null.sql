SELECT o.* REPLACE (CASE WHEN gone.employee_id IS NULL THEN o.employee_id END AS employee_id)
FROM retail_orders o
LEFT JOIN (SELECT * FROM retail_employees WHERE branch_id IS NULL) gone
    ON gone.employee_id = o.employee_id
