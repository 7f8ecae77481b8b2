-- Loans by month of first default and product.
SELECT CAST(date_trunc('month', first_default_date) AS DATE) AS default_month, product_id,
       count(*) AS loans,
       count(*) FILTER (WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('P', 'C', 'K')) AS still_open,
       count(*) FILTER (WHERE upper(trim(status)) = 'K') AS written_off,
       count(*) FILTER (WHERE upper(trim(status)) = 'P') AS repaid,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM loans WHERE first_default_date IS NOT NULL
GROUP BY 1, 2
