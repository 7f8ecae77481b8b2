-- Per loan and month of the 19-month horizon: principal, taxed interest and fees.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date'),
dues AS (
    SELECT i.loan_id, i.installment_id, i.due_date,
           CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable
                     ELSE i.principal END AS DECIMAL(12,2)) AS principal_due,
           CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book
                     ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date)
                END AS DECIMAL(12,2)) AS interest_due,
           (year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of)) AS k
    FROM installments i, p
    WHERE upper(trim(i.status)) <> 'P'
)
SELECT loan_id, CAST(k AS INTEGER) AS month_offset, 'PAGOMES' || lpad(CAST(k AS VARCHAR), 2, '0') AS label,
       CAST(sum(principal_due) AS DECIMAL(12,2)) AS principal,
       CAST(round(CAST(sum(interest_due) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2) AS DECIMAL(12,2)) AS interest,
       CAST(0 AS DECIMAL(12,2)) AS fees
FROM dues
WHERE k BETWEEN 0 AND 18
GROUP BY loan_id, k
