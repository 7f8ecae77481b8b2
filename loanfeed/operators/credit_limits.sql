-- Per loan: credit line found, credit limit and available credit.
SELECT l.loan_id, l.credit_line_id, c.credit_line_id IS NOT NULL AS line_found,
       CAST(coalesce(c.authorized, l.amount) AS DECIMAL(12,2)) AS credit_limit,
       CAST(coalesce(c.available, 0) AS DECIMAL(12,2)) AS available_credit
FROM loans l LEFT JOIN credit_lines c ON c.credit_line_id = l.credit_line_id
