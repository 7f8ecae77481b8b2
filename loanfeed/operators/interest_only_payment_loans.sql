-- Loans with interest lines and no principal line.
WITH lines AS (SELECT DISTINCT * FROM payments),
per_loan AS (
    SELECT loan_id,
           count(*) FILTER (WHERE cap_ordinary + cap_ordinary + cap_late + cap_overdue > 0) AS principal_lines,
           count(*) FILTER (WHERE int_ordinary + int_late + int_overdue > 0) AS interest_lines,
           max(CASE WHEN int_ordinary + int_late + int_overdue > 0 THEN paid_date END) AS last_interest_date
    FROM lines GROUP BY loan_id
)
SELECT l.loan_id, s.interest_lines, s.last_interest_date, l.start_date
FROM loans l JOIN per_loan s ON s.loan_id = l.loan_id
WHERE s.principal_lines = 0 AND s.interest_lines > 0
