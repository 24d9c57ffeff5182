-- Dated orders that have items.
SELECT order_id, customer_id, branch_id, order_timestamp, order_date,
       count(*) AS lines, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(20, 2) AS amount
FROM $sale_lines
GROUP BY ALL
