WITH points AS (
    SELECT category_id, ln(quantity) AS y,
           ln((unit_price * 100)::BIGINT / (price * 100)::BIGINT) AS x
    FROM retail_order_items
    JOIN retail_products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND price > 0
)
SELECT category_id, count(*) AS lines,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity
FROM points
GROUP BY category_id
