SELECT DISTINCT order_id, customer_id,
       coalesce(o.order_timestamp, CASE WHEN timestamp_omitted THEN sent_at END) AS order_timestamp,
       branch_id, employee_id, timestamp_omitted AND o.order_timestamp IS NULL AS defaulted
FROM incoming_orders o
