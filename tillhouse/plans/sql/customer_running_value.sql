SELECT order_id, customer_id, row_number() OVER history AS order_number, amount AS order_total,
       (sum(amount) OVER history)::DECIMAL(20, 2) AS value_to_date,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous
FROM $sold_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
