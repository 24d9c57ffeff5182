-- Once it has caught up, the stream has the batch report's rows.
SELECT * FROM $category_sales_by_month
