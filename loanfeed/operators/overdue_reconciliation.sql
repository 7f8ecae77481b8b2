-- Loans whose overdue principal disagrees with that of their aged installments.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date'),
aged AS (
    SELECT i.loan_id, sum(i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable) AS overdue
    FROM installments i, p WHERE i.payable_date < p.as_of GROUP BY i.loan_id
),
cmp AS (
    SELECT l.loan_id, CAST(l.cap_late + l.cap_overdue AS DECIMAL(12,2)) AS loan_overdue,
           CAST(coalesce(a.overdue, 0) AS DECIMAL(14,2)) AS installment_overdue
    FROM loans l LEFT JOIN aged a ON a.loan_id = l.loan_id
)
SELECT loan_id, loan_overdue, installment_overdue,
       CAST(loan_overdue - installment_overdue AS DECIMAL(14,2)) AS difference
FROM cmp
WHERE loan_overdue IS NULL OR loan_overdue <> installment_overdue
