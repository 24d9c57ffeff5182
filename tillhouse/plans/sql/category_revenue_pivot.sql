SELECT printf('%d-%02d', year, month) AS period,
       max(total_revenue) FILTER (category_name = 'Audio') AS audio,
       max(total_revenue) FILTER (category_name = 'Books') AS books,
       max(total_revenue) FILTER (category_name = 'Camping') AS camping,
       max(total_revenue) FILTER (category_name = 'Crafts') AS crafts,
       max(total_revenue) FILTER (category_name = 'Cycling') AS cycling,
       max(total_revenue) FILTER (category_name = 'Festive') AS festive,
       max(total_revenue) FILTER (category_name = 'Garden') AS garden,
       max(total_revenue) FILTER (category_name = 'Lighting') AS lighting,
       max(total_revenue) FILTER (category_name = 'Linen') AS linen,
       max(total_revenue) FILTER (category_name = 'Stationery') AS stationery,
       max(total_revenue) FILTER (category_name = 'Teas') AS teas,
       max(total_revenue) FILTER (category_name = 'Tools') AS tools
FROM $category_sales_by_month
GROUP BY ALL
ORDER BY period
