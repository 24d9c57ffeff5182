WITH daily AS (
    SELECT d.branch_id, full_date, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT branch_id, full_date FROM retail_branches, $dim_time_load) d
    LEFT JOIN $sale_lines s ON s.branch_id = d.branch_id AND s.order_date = d.full_date
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER four_weeks)::DECIMAL(20, 2) AS revenue_28_days,
       (sum(revenue) OVER this_year)::DECIMAL(20, 2) AS revenue_year_to_date
FROM daily
WINDOW four_weeks AS (PARTITION BY branch_id ORDER BY full_date RANGE INTERVAL 27 DAYS PRECEDING),
       this_year AS (PARTITION BY branch_id, year(full_date) ORDER BY full_date)
