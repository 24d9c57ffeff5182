SELECT year, week, printf('%d-W%02d', year, week) AS period, avg(total_revenue) AS avg_order_value
FROM $order_totals
GROUP BY ALL
ORDER BY year, week
