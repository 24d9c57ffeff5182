WITH limits (table_name, column_name, most) AS (
    VALUES ('dim_product', 'name', 256), ('dim_product', 'category_name', 256),
           ('dim_branch', 'city', 256), ('dim_branch', 'region_name', 256),
           ('dim_employee', 'first_name', 255), ('dim_employee', 'last_name', 255),
           ('dim_employee', 'email', 100),
           ('dim_customer', 'first_name', 255), ('dim_customer', 'last_name', 255),
           ('dim_customer', 'email', 100), ('dim_customer', 'phone', 30),
           ('dim_customer', 'address', 255)
), members AS (
    SELECT 'dim_product' AS table_name, * FROM $products_with_category
    UNION ALL BY NAME SELECT 'dim_branch' AS table_name, * FROM $branches_with_region
    UNION ALL BY NAME SELECT 'dim_employee' AS table_name, * FROM retail_employees
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, * FROM retail_customers
), texts AS (
    UNPIVOT members
    ON name, category_name, city, region_name, first_name, last_name, email, phone, address
    INTO NAME column_name VALUE text
)
SELECT table_name, column_name,
       count(text) AS rows_checked,
       count(*) FILTER (length(text) > most) AS bad_rows,
       max(length(text))::INT AS longest,
       NULL::DECIMAL(10, 2) AS lowest_price
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name
UNION ALL
SELECT 'dim_product', 'price', count(price), count(*) FILTER (price <= 0), NULL, min(price)
FROM $products_with_category
