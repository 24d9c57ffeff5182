WITH RECURSIVE accounts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM retail_customers
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM accounts a JOIN accounts b ON a.email = b.email AND a.email <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b ON a.digits = b.digits
    WHERE length(a.digits) >= 7 AND trim(a.digits, '0') <> ''
), reachable AS (
    SELECT customer_id, customer_id AS member FROM accounts
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = member
), spent AS (
    SELECT customer_id AS member, sum(amount) AS amount FROM $sale_lines GROUP BY ALL
)
SELECT customer_id, min(member) AS household_id, count(*) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS household_value
FROM reachable
LEFT JOIN spent USING (member)
GROUP BY ALL
