SELECT DISTINCT *
FROM incoming_customers
WHERE customer_id IS NOT NULL
  AND length(first_name) <= 255 AND length(last_name) <= 255
  AND length(phone) <= 30 AND length(email) <= 100
  AND coalesce(length(address), 0) <= 255
