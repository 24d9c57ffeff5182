SELECT *
FROM $final_products
SEMI JOIN retail_products USING (product_id)
