SELECT strftime(order_timestamp, '%Y%m%d')::INT AS date_key, order_id, product_id, i.branch_id,
       customer_id, e.employee_id, quantity, unit_price, amount::DECIMAL(10, 2) AS line_total
FROM $item_outcomes i
LEFT JOIN retail_employees e ON e.employee_id = i.employee_id
WHERE outcome = 'loaded'
