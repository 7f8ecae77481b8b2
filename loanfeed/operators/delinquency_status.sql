-- Per loan: first default date, oldest arrears, days past due and installment counters.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date'),
oldest AS (
    SELECT loan_id, min(due_date) AS oldest_arrears_due FROM installments
    WHERE upper(trim(status)) IN ('A', 'B') GROUP BY loan_id
),
counters AS (
    SELECT i.loan_id, max(i.installment_id) AS current_installment,
           count(*) FILTER (WHERE upper(trim(i.status)) IN ('A', 'B')) AS installments_in_arrears
    FROM installments i, p
    WHERE i.start_date <= p.as_of AND upper(trim(i.status)) <> 'P'
    GROUP BY i.loan_id
)
SELECT l.loan_id, l.first_default_date, o.oldest_arrears_due,
       CAST(date_diff('day', coalesce(o.oldest_arrears_due, p.as_of), p.as_of) AS INTEGER) AS days_past_due,
       c.current_installment, c.installments_in_arrears
FROM loans l CROSS JOIN p
LEFT JOIN oldest o ON o.loan_id = l.loan_id
LEFT JOIN counters c ON c.loan_id = l.loan_id
