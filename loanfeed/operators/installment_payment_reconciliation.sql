-- Installments whose settled principal disagrees with their payments, and payments without an installment.
WITH lines AS (
    SELECT DISTINCT ON (transaction_no) loan_id, installment_id, cap_ordinary + cap_late + cap_overdue AS principal FROM payments
),
received AS (
    SELECT loan_id, installment_id, coalesce(sum(principal), 0) AS received FROM lines GROUP BY loan_id, installment_id
),
owed AS (
    SELECT DISTINCT loan_id, installment_id, principal - (cap_current + cap_late + cap_overdue + cap_not_payable) AS settled FROM installments
)
SELECT coalesce(o.loan_id, r.loan_id) AS loan_id, coalesce(o.installment_id, r.installment_id) AS installment_id,
       o.loan_id IS NOT NULL AS has_installment,
       CAST(CASE WHEN o.loan_id IS NULL THEN 0 ELSE settled END AS DECIMAL(14, 2)) AS settled_principal,
       CAST(coalesce(received, 0) AS DECIMAL(18, 2)) AS received_principal,
       CAST(CASE WHEN o.loan_id IS NULL THEN 0 ELSE settled END - coalesce(received, 0) AS DECIMAL(18, 2)) AS difference
FROM owed o FULL JOIN received r ON o.loan_id = r.loan_id AND o.installment_id = r.installment_id
WHERE o.loan_id IS NULL OR settled IS NULL OR settled <> coalesce(received, 0)
