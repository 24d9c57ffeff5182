-- What the unit forecast is measured against.
SELECT branch_id, category_id, month,
       sum(if(sold_in = make_date(2024, month, 1), quantity, 0))::BIGINT AS actual_units,
       sum(if(sold_in = make_date(2023, month, 1), quantity, 0))::BIGINT AS last_year_units
FROM (
    SELECT *, date_trunc('month', order_date) AS sold_in, unnest([10, 11, 12]) AS month
    FROM $sale_lines
    JOIN retail_products USING (product_id)
)
GROUP BY branch_id, category_id, month
HAVING min(order_date) < '2024-10-01'
