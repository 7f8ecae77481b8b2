-- Normalised tax ids held by two or more customers.
WITH ids AS (
    SELECT upper(trim(tax_id)) AS tax_id, customer_id FROM customers
    WHERE tax_id IS NOT NULL AND upper(trim(tax_id)) <> ''
)
SELECT tax_id, count(DISTINCT customer_id) AS customers, list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids
FROM ids GROUP BY tax_id HAVING count(DISTINCT customer_id) > 1
