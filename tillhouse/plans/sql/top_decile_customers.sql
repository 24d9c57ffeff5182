SELECT * EXCLUDE (decile)
FROM $ranked_customers
QUALIFY value_rank <= ceil(count(*) OVER () / 10)
