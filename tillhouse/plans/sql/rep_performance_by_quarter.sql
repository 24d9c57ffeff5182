SELECT e.employee_id, first_name, last_name,
       year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM $sale_lines s
LEFT JOIN retail_employees e ON e.employee_id = s.employee_id
GROUP BY ALL
ORDER BY 1 NULLS LAST, year DESC, quarter
