SELECT * EXCLUDE (branch_id)
FROM retail_employees
