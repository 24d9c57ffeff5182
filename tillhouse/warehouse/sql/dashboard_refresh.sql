WITH reports(report, row_count, revenue) AS (
    SELECT 'category_sales_by_month', count(*), sum(total_revenue) FROM $category_sales_by_month
    UNION ALL
    SELECT 'revenue_by_branch', count(*), sum(revenue) FROM $revenue_by_branch
    UNION ALL
    SELECT 'revenue_by_region', count(*), sum(revenue) FROM $revenue_by_region
    UNION ALL
    SELECT 'top_decile_customer_categories', count(*), sum(total_revenue)
    FROM $top_decile_customer_categories
    UNION ALL
    SELECT 'weekly_avg_order_value', count(*), NULL FROM $weekly_avg_order_value
    UNION ALL
    SELECT 'unsold_products_by_branch', count(*), NULL FROM $unsold_pairs
    UNION ALL
    SELECT 'rep_performance_by_quarter', count(*), sum(revenue) FROM $rep_performance_by_quarter
)
SELECT report, row_count, revenue::DECIMAL(20, 2) AS revenue
FROM reports
