-- June 2026 for a credit bureau: identity, balance and 24 months of payment history of every loan, newest month first.
WITH months AS (SELECT k, last_day(DATE '2026-06-30' - to_months(CAST(k AS INTEGER))) AS month_end FROM range(24) t(k)),
once AS (SELECT DISTINCT * FROM loan_month_ends),
reported AS (SELECT * FROM once WHERE month_end = DATE '2026-06-30'),
history AS (
    SELECT r.loan_id, max(o.days_past_due) AS worst,
           string_agg(CASE WHEN o.loan_id IS NULL THEN '-' WHEN o.days_past_due <= 0 THEN '0' WHEN o.days_past_due <= 30 THEN '1'
                           WHEN o.days_past_due <= 60 THEN '2' WHEN o.days_past_due <= 90 THEN '3' ELSE '4' END, '' ORDER BY k) AS codes
    FROM reported r CROSS JOIN months m LEFT JOIN once o ON o.loan_id = r.loan_id AND o.month_end = m.month_end
    GROUP BY r.loan_id
),
people AS (
    SELECT customer_id, nullif(upper(regexp_replace(tax_id, '^\s+|\s+$', '', 'g')), '') AS tax_id,
           nullif(upper(regexp_replace(national_id, '^\s+|\s+$', '', 'g')), '') AS national_id
    FROM customers
)
SELECT r.loan_id, p.tax_id, p.national_id, r.days_past_due, r.principal_balance, h.codes AS payment_history, h.worst AS worst_days_past_due,
       CASE WHEN l.loan_id IS NULL THEN 'no loan' WHEN p.customer_id IS NULL THEN 'no customer'
            WHEN p.tax_id IS NULL AND p.national_id IS NULL THEN 'no identity' END AS rejected
FROM reported r JOIN history h ON h.loan_id = r.loan_id
LEFT JOIN loans l ON l.loan_id = r.loan_id
LEFT JOIN people p ON p.customer_id = l.customer_id
