WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS monday, count(*) AS orders, avg(amount) AS mean
    FROM $sold_orders
    GROUP BY ALL
), weeks AS (
    SELECT (SELECT max(monday) FROM weekly) - 7 * range::INT AS week_start FROM range(52)
)
SELECT week_start, printf('%d-W%02d', isoyear(week_start), week(week_start)) AS period,
       coalesce(this.orders, 0) AS orders, this.mean AS avg_order_value,
       this.mean / nullif(previous.mean, 0) AS ratio_to_previous
FROM weeks
LEFT JOIN weekly this ON this.monday = week_start
LEFT JOIN weekly previous ON previous.monday = week_start - 7
WHERE week_start IS NOT NULL
