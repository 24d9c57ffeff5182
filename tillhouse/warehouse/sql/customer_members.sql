SELECT customer_id, first_name, last_name, phone, email, address
FROM retail_customers
