-- Per loan over started unpaid installments: highest number and how many are in arrears.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date')
SELECT i.loan_id, max(i.installment_id) AS current_installment,
       count(*) FILTER (WHERE upper(trim(i.status)) IN ('A', 'B')) AS installments_in_arrears
FROM installments i, p
WHERE i.start_date <= p.as_of AND upper(trim(i.status)) <> 'P'
GROUP BY i.loan_id
