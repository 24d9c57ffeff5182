SELECT outcome, count(order_id) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM (SELECT unnest(['no_order', 'undated', 'no_dimension', 'bad_value', 'loaded']) AS outcome)
LEFT JOIN $item_outcomes USING (outcome)
GROUP BY ALL
