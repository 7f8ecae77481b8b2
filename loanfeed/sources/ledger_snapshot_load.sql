-- Rows read, loaded and quarantined (a key column is null) per ledger table.
SELECT 'loans' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (loan_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE loan_id IS NULL) AS rows_quarantined
FROM loans
UNION ALL
SELECT 'installments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (loan_id IS NULL OR installment_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE loan_id IS NULL OR installment_id IS NULL) AS rows_quarantined
FROM installments
UNION ALL
SELECT 'payments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (loan_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE loan_id IS NULL) AS rows_quarantined
FROM payments
UNION ALL
SELECT 'movements' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (movement_id IS NULL OR loan_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE movement_id IS NULL OR loan_id IS NULL) AS rows_quarantined
FROM movements
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE customer_id IS NULL) AS rows_quarantined
FROM customers
UNION ALL
SELECT 'credit_lines' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (credit_line_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE credit_line_id IS NULL) AS rows_quarantined
FROM credit_lines
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (product_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE product_id IS NULL) AS rows_quarantined
FROM products
UNION ALL
SELECT 'frequencies' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (frequency_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE frequency_id IS NULL) AS rows_quarantined
FROM frequencies
UNION ALL
SELECT 'loan_xref' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (loan_id IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE loan_id IS NULL) AS rows_quarantined
FROM loan_xref
