WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM $sold_orders
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
JOIN $sold_orders USING (customer_id)
GROUP BY ALL
