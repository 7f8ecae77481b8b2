-- Per reference between ledger tables: child rows, orphan rows and orphan values.
SELECT 'installments' AS child_table, 'loan_id' AS child_column, 'loans' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.loan_id) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_ids
FROM installments c WHERE c.loan_id IS NOT NULL
UNION ALL
SELECT 'payments' AS child_table, 'loan_id' AS child_column, 'loans' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.loan_id) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_ids
FROM payments c WHERE c.loan_id IS NOT NULL
UNION ALL
SELECT 'movements' AS child_table, 'loan_id' AS child_column, 'loans' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.loan_id) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_ids
FROM movements c WHERE c.loan_id IS NOT NULL
UNION ALL
SELECT 'loan_xref' AS child_table, 'loan_id' AS child_column, 'loans' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.loan_id) FILTER (WHERE c.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_ids
FROM loan_xref c WHERE c.loan_id IS NOT NULL
UNION ALL
SELECT 'delivery_responses' AS child_table, 'object_key' AS child_column, 'loans' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.object_key NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.object_key) FILTER (WHERE c.object_key NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)) AS orphan_ids
FROM delivery_responses c WHERE c.object_key IS NOT NULL
UNION ALL
SELECT 'loans' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_ids
FROM loans c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'credit_lines' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_ids
FROM credit_lines c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'loans' AS child_table, 'credit_line_id' AS child_column, 'credit_lines' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.credit_line_id NOT IN (SELECT credit_line_id FROM credit_lines WHERE credit_line_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.credit_line_id) FILTER (WHERE c.credit_line_id NOT IN (SELECT credit_line_id FROM credit_lines WHERE credit_line_id IS NOT NULL)) AS orphan_ids
FROM loans c WHERE c.credit_line_id IS NOT NULL
UNION ALL
SELECT 'loans' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_ids
FROM loans c WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'loans' AS child_table, 'frequency_id' AS child_column, 'frequencies' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE upper(trim(c.frequency_id)) NOT IN (SELECT upper(trim(frequency_id)) FROM frequencies WHERE frequency_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT upper(trim(c.frequency_id))) FILTER (WHERE upper(trim(c.frequency_id)) NOT IN (SELECT upper(trim(frequency_id)) FROM frequencies WHERE frequency_id IS NOT NULL)) AS orphan_ids
FROM loans c WHERE c.frequency_id IS NOT NULL
