SELECT branch_id, (row_number() OVER (ORDER BY branch_id))::INT AS list_position,
       count(*) AS unsold_products, (sum(count(*)) OVER ())::BIGINT AS all_unsold_pairs
FROM $unsold_pairs
GROUP BY branch_id
