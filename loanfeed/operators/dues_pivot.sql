-- One row per loan with dues in the horizon, a zero-filled total per month.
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
SELECT loan_id,
       CAST(coalesce(sum(CASE WHEN k = 0 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 0 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES00,
       CAST(coalesce(sum(CASE WHEN k = 1 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 1 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES01,
       CAST(coalesce(sum(CASE WHEN k = 2 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 2 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES02,
       CAST(coalesce(sum(CASE WHEN k = 3 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 3 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES03,
       CAST(coalesce(sum(CASE WHEN k = 4 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 4 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES04,
       CAST(coalesce(sum(CASE WHEN k = 5 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 5 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES05,
       CAST(coalesce(sum(CASE WHEN k = 6 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 6 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES06,
       CAST(coalesce(sum(CASE WHEN k = 7 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 7 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES07,
       CAST(coalesce(sum(CASE WHEN k = 8 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 8 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES08,
       CAST(coalesce(sum(CASE WHEN k = 9 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 9 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES09,
       CAST(coalesce(sum(CASE WHEN k = 10 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 10 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES10,
       CAST(coalesce(sum(CASE WHEN k = 11 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 11 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES11,
       CAST(coalesce(sum(CASE WHEN k = 12 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 12 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES12,
       CAST(coalesce(sum(CASE WHEN k = 13 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 13 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES13,
       CAST(coalesce(sum(CASE WHEN k = 14 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 14 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES14,
       CAST(coalesce(sum(CASE WHEN k = 15 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 15 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES15,
       CAST(coalesce(sum(CASE WHEN k = 16 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 16 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES16,
       CAST(coalesce(sum(CASE WHEN k = 17 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 17 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES17,
       CAST(coalesce(sum(CASE WHEN k = 18 THEN principal_due END) + round(CAST(sum(CASE WHEN k = 18 THEN interest_due END) AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PAGOMES18
FROM dues
WHERE k BETWEEN 0 AND 18
GROUP BY loan_id
