SELECT year, week, count(*) AS orders, sum(total_revenue)::DECIMAL(20, 2) AS revenue,
       avg(total_revenue) AS avg_order_value
FROM $order_totals
GROUP BY ALL
