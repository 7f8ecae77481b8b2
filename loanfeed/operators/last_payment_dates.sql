-- Last principal and interest payment dates per loan; interest kept only with a principal payment.
WITH last_paid AS (
    SELECT loan_id,
           max(CASE WHEN cap_ordinary + cap_ordinary + cap_late + cap_overdue > 0 THEN paid_date END) AS principal_date,
           max(CASE WHEN int_ordinary + int_late + int_overdue > 0 THEN paid_date END) AS interest_date
    FROM payments GROUP BY loan_id
)
SELECT l.loan_id, coalesce(s.principal_date, l.start_date) AS last_principal_payment_date,
       CASE WHEN s.principal_date IS NOT NULL THEN coalesce(s.interest_date, l.start_date) ELSE l.start_date END
           AS last_interest_payment_date
FROM loans l LEFT JOIN last_paid s ON s.loan_id = l.loan_id
