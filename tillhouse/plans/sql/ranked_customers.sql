WITH spent AS (
    SELECT customer_id, first_name, last_name, sum(amount)::DECIMAL(20, 2) AS total_purchase
    FROM $sale_lines
    JOIN retail_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER by_value AS value_rank, (ntile(10) OVER by_value)::INT AS decile
FROM spent
WINDOW by_value AS (ORDER BY total_purchase DESC, customer_id)
