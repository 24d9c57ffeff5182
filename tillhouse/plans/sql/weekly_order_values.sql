-- All order values of each week, from which exact quantiles can be read.
SELECT date_trunc('week', order_date)::DATE AS week_start, list(amount) AS order_values
FROM $sold_orders
GROUP BY ALL
