WITH sold AS (
    SELECT category_id, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS amount
    FROM $sale_lines
    JOIN retail_products USING (product_id)
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sold
), series AS (
    SELECT category_id, month_start, coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT category_id, months.month_start FROM sold, months)
    LEFT JOIN sold USING (category_id, month_start)
)
SELECT *,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS month_share,
       revenue / nullif(lag(revenue, 1) OVER history, 0) AS ratio_to_previous_month,
       revenue / nullif(lag(revenue, 12) OVER history, 0) AS ratio_to_previous_year
FROM series
WINDOW history AS (PARTITION BY category_id ORDER BY month_start)
