-- Installments past their payable date at the business date, with days late and outstanding principal.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date')
SELECT i.loan_id, i.installment_id, i.payable_date, i.status,
       CAST(date_diff('day', i.payable_date, p.as_of) AS INTEGER) AS days_late,
       CAST(i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable AS DECIMAL(12,2)) AS outstanding_principal
FROM installments i, p
WHERE i.payable_date < p.as_of
