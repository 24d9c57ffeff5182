WITH members AS (
    SELECT table_name, member_key AS key,
           CASE table_name
               WHEN 'legacy_dim_time' THEN to_json((full_date, week, month, year, quarter))
               WHEN 'legacy_dim_branch' THEN to_json((branch_id, city, region_id, region_name))
               WHEN 'legacy_dim_employee' THEN to_json((employee_id, first_name, last_name, email))
               WHEN 'legacy_dim_customer'
                   THEN to_json((customer_id, first_name, last_name, phone, email, address))
           END AS content,
           CASE table_name
               WHEN 'legacy_dim_time' THEN list_count([day(full_date), week, month, year, quarter]) = 5
               WHEN 'legacy_dim_branch' THEN list_count([branch_id, region_id]) = 2
                   AND length(city) <= 256 AND length(region_name) <= 256
               ELSE length(first_name) <= 255 AND length(last_name) <= 255 AND length(email) <= 100
                   AND if(table_name = 'legacy_dim_employee', employee_id IS NOT NULL,
                          customer_id IS NOT NULL AND length(phone) <= 30
                              AND coalesce(length(address), 0) <= 255)
           END AS sound
    FROM legacy_dimensions
    WHERE content IS NOT NULL
    UNION ALL
    SELECT 'legacy_dim_product', product_key, to_json(version),
           list_count([product_id, category_id, day(valid_from)]) = 3 AND price > 0
               AND length(name) <= 256 AND length(category_name) <= 256
    FROM legacy_dim_product AS version
), dimensions AS (
    SELECT table_name, key,
           CASE WHEN row_number() OVER (PARTITION BY table_name, key, content) > 1 THEN 'copy'
                WHEN count(DISTINCT content) OVER (PARTITION BY table_name, key) > 1
                    THEN 'key_conflict'
                WHEN sound THEN 'imported'
                ELSE 'bad_value' END AS outcome
    FROM members
), imported AS (
    SELECT table_name[12:] || key FROM dimensions WHERE outcome = 'imported'
), facts AS (
    SELECT line_total, employee_key,
           CASE WHEN row_number() OVER (PARTITION BY to_json(fact)) > 1 THEN 'copy'
                WHEN count(DISTINCT to_json(fact)) OVER (PARTITION BY fact_key) > 1
                    THEN 'key_conflict'
                WHEN (list_count([date_key, product_key, branch_key, customer_key, order_id]) = 5
                      AND quantity > 0 AND unit_price >= 0
                      AND line_total = quantity::HUGEINT * unit_price) IS NOT TRUE THEN 'bad_value'
                WHEN 'time' || date_key IN (FROM imported)
                     AND 'product' || product_key IN (FROM imported)
                     AND 'branch' || branch_key IN (FROM imported)
                     AND 'customer' || customer_key IN (FROM imported) THEN 'imported'
                ELSE 'orphan' END AS outcome
    FROM legacy_fact_retail AS fact
)
SELECT 'legacy_fact_retail' AS table_name, outcome,
       count(*) AS row_count,
       coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (employee_key IS NULL
           OR outcome = 'imported' AND 'employee' || employee_key NOT IN (FROM imported)) AS without_rep
FROM facts
GROUP BY outcome
UNION ALL
SELECT table_name, outcome, count(*), NULL, NULL FROM dimensions GROUP BY table_name, outcome
