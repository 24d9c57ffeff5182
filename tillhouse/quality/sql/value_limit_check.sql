WITH verdicts(table_name, record_id, verdict) AS (
    SELECT 'product_updates', update_id,
           unnest([('price', 'not_positive', price <= 0), ('name', 'too_long', length(name) > 255)])
    FROM product_updates
    UNION ALL
    SELECT 'incoming_customers', record_id,
           unnest([('first_name', 'too_long', length(first_name) > 255),
                   ('last_name', 'too_long', length(last_name) > 255),
                   ('address', 'too_long', length(address) > 255),
                   ('email', 'too_long', length(email) > 100),
                   ('phone', 'too_long', length(phone) > 30)])
    FROM incoming_customers
    UNION ALL
    SELECT 'incoming_order_items', line_id,
           unnest([('quantity', 'not_positive', quantity <= 0),
                   ('unit_price', 'not_positive', unit_price <= 0),
                   ('unit_price', 'out_of_range', unit_price >= 100000000),
                   ('line_total', 'out_of_range',
                    abs(quantity * unit_price::DECIMAL(20, 2)) >= 100000000)])
    FROM incoming_order_items
)
SELECT DISTINCT table_name, record_id, verdict[1] AS column_name, verdict[2] AS rule
FROM verdicts
WHERE verdict[3]
