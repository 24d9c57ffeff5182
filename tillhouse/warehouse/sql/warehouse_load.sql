SELECT table_name, if(aborts, 'aborted', 'loaded') AS status,
       if(aborts, 0, row_count) AS row_count, if(aborts, NULL, revenue) AS revenue
FROM $full_table_sizes
