WITH RECURSIVE holders AS (
    SELECT order_id, [product_id] AS products, 0::BIGINT AS baskets FROM retail_order_items
    UNION ALL
    SELECT * FROM (
        SELECT h.order_id, list_append(products, product_id),
               count(*) OVER (PARTITION BY products, product_id) AS holding
        FROM holders h
        JOIN retail_order_items i ON i.order_id = h.order_id AND product_id > products[-1]
    )
    WHERE holding >= 20
      AND holding * 10000 >= (SELECT count(DISTINCT order_id) FROM retail_order_items)
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids,
       len(products)::INT AS set_size, baskets
FROM holders
WHERE len(products) > 1
