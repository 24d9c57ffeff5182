SELECT * EXCLUDE (value_rank)
FROM $ranked_customers
