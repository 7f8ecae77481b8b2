-- Loans with movements of the business date above cursor 0.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date')
SELECT m.loan_id, count(*) AS movements, max(m.movement_id) AS last_movement_id
FROM movements m, p
WHERE m.op_date = p.as_of AND m.movement_id > 0
GROUP BY m.loan_id
