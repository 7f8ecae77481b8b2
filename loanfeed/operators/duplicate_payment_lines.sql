-- Transaction numbers stored on more than one payment row.
SELECT transaction_no, any_value(loan_id) AS loan_id, any_value(paid_date) AS paid_date,
       CAST(any_value(cap_ordinary + cap_late + cap_overdue) AS DECIMAL(12,2)) AS principal_paid,
       count(*) AS copies
FROM payments
GROUP BY transaction_no
HAVING count(*) > 1
