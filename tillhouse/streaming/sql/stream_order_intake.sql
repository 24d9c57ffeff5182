SELECT DISTINCT order_id, order_timestamp, sent_at,
       CASE WHEN order_id IN (SELECT order_id FROM retail_orders) THEN 'present'
            WHEN (customer_id IN (SELECT customer_id FROM retail_customers)) IS NOT TRUE
                THEN 'bad_customer'
            WHEN (branch_id IN (SELECT branch_id FROM retail_branches)) IS NOT TRUE
                THEN 'bad_branch'
            WHEN employee_id IS NOT NULL
             AND employee_id NOT IN (SELECT employee_id FROM retail_employees) THEN 'bad_employee'
            ELSE 'accepted' END AS status
FROM incoming_orders
