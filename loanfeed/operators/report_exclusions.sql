-- Open loans without a balance record, with the first reason.
WITH open_loans AS (
    SELECT * FROM loans WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('P', 'C', 'K')
),
reasons AS (
    SELECT loan_id,
           CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                WHEN frequency_id IS NULL
                  OR upper(trim(frequency_id)) NOT IN (SELECT upper(trim(frequency_id)) FROM frequencies) THEN 'unknown_frequency'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'missing_customer'
           END AS reason
    FROM open_loans
)
SELECT loan_id, reason FROM reasons WHERE reason IS NOT NULL
