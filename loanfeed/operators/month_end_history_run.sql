-- The month-end history after closing June 2026: other months as they were, June from the loans' present state.
WITH day AS (SELECT DATE '2026-06-30' AS as_of),
arrears AS (
    SELECT loan_id, min(due_date) AS oldest FROM installments WHERE upper(trim(status)) IN ('A', 'B') GROUP BY loan_id
),
due AS (
    SELECT loan_id, sum(coalesce(principal, 0) + coalesce(interest, 0)) AS amount
    FROM installments, day WHERE date_trunc('month', due_date) = date_trunc('month', as_of) GROUP BY loan_id
),
lines AS (
    SELECT DISTINCT transaction_no, loan_id, coalesce(cap_ordinary, 0) + coalesce(cap_late, 0) + coalesce(cap_overdue, 0)
           + coalesce(int_ordinary, 0) + coalesce(int_late, 0) + coalesce(int_overdue, 0) AS amount
    FROM payments, day WHERE date_trunc('month', paid_date) = date_trunc('month', as_of)
),
paid AS (SELECT loan_id, sum(amount) AS amount FROM lines GROUP BY loan_id)
SELECT DISTINCT m.* FROM loan_month_ends m, day WHERE month_end <> as_of
UNION ALL
SELECT l.loan_id, as_of, CAST(greatest(date_diff('day', coalesce(oldest, as_of), as_of), 0) AS INTEGER),
       cap_current + cap_late + cap_overdue + cap_not_payable, coalesce(due.amount, 0), coalesce(paid.amount, 0), NULL
FROM loans l CROSS JOIN day
LEFT JOIN arrears ON arrears.loan_id = l.loan_id
LEFT JOIN due ON due.loan_id = l.loan_id
LEFT JOIN paid ON paid.loan_id = l.loan_id
WHERE l.start_date <= as_of AND upper(trim(l.status)) NOT IN ('P', 'C', 'I')
