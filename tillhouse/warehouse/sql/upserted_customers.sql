WITH latest AS (
    SELECT customer_id, first_name, last_name, phone, email, address
    FROM $valid_customer_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, record_id DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM retail_customers
)
SELECT *, if(customer_id IN (SELECT customer_id FROM retail_customers), 'updated', 'inserted')
              AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM retail_customers ANTI JOIN changed USING (customer_id)
