-- Per payment date over distinct lines: lines, loans, principal and interest, reversals.
WITH lines AS (SELECT DISTINCT * FROM payments)
SELECT paid_date, count(*) AS lines, count(DISTINCT loan_id) AS loans,
       CAST(coalesce(sum(cap_ordinary + cap_late + cap_overdue), 0) AS DECIMAL(18,2)) AS principal_paid,
       CAST(coalesce(sum(int_ordinary + int_late + int_overdue), 0) AS DECIMAL(18,2)) AS interest_paid,
       count(*) FILTER (WHERE cap_ordinary < 0 OR cap_late < 0 OR cap_overdue < 0
                           OR int_ordinary < 0 OR int_late < 0 OR int_overdue < 0) AS reversal_lines
FROM lines
GROUP BY paid_date
