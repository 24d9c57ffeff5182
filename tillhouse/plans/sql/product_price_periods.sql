WITH days AS (
    SELECT product_id, order_date, unit_price, sum(sum(quantity)) OVER same_day AS units
    FROM $sale_lines
    GROUP BY product_id, order_date, unit_price
    WINDOW same_day AS (PARTITION BY product_id, order_date)
    QUALIFY row_number() OVER (same_day ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
    FROM days
)
SELECT product_id, min(order_date) AS first_day, max(order_date) AS last_day, unit_price,
       count(*) AS selling_days, sum(units)::BIGINT AS units
FROM runs
GROUP BY product_id, unit_price, run
