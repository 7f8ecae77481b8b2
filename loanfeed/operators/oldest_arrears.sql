-- Per loan, the earliest due date among installments in arrears or overdue.
SELECT loan_id, min(due_date) AS oldest_arrears_due, count(*) AS arrears_installments
FROM installments
WHERE upper(trim(status)) IN ('A', 'B')
GROUP BY loan_id
