SELECT order_id, year(order_date)::INT AS year, week(order_date)::INT AS week,
       lines, units, amount AS total_revenue
FROM $sold_orders
