SELECT customer_id, (max(max(order_date)) OVER () + 1 - max(order_date))::INT AS recency_days,
       count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM $sold_orders
GROUP BY customer_id
