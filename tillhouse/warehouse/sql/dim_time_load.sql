WITH days AS (
    SELECT unnest(generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM retail_orders
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       week(full_date)::SMALLINT AS week, month(full_date)::SMALLINT AS month,
       year(full_date)::SMALLINT AS year, quarter(full_date)::SMALLINT AS quarter
FROM days
