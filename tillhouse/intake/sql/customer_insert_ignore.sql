WITH sign_ups AS (
    SELECT *
    FROM $valid_customer_records
    ANTI JOIN retail_customers USING (customer_id)
    QUALIFY record_id = min(record_id) OVER (PARTITION BY customer_id)
)
SELECT *, false AS inserted FROM retail_customers
UNION ALL
SELECT customer_id, first_name, last_name, phone, email, address, true
FROM sign_ups
ANTI JOIN retail_customers USING (email)
QUALIFY record_id = min(record_id) OVER (PARTITION BY email)
