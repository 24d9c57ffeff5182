SELECT count(DISTINCT order_id) AS orders, count(*) AS order_lines,
       (SELECT count(*) FROM retail_products) AS products,
       (SELECT count(*) FROM retail_branches) AS branches,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM $sale_lines
