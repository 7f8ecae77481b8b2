-- Which payment line pays how much of which installment: overlaps of two running totals.
WITH lines AS (
    SELECT DISTINCT loan_id, paid_date, transaction_no, coalesce(cap_ordinary, 0) + coalesce(cap_late, 0) + coalesce(cap_overdue, 0)
           + coalesce(int_ordinary, 0) + coalesce(int_late, 0) + coalesce(int_overdue, 0) AS money
    FROM payments
),
levels AS (
    SELECT *, sum(money) OVER (PARTITION BY loan_id ORDER BY paid_date, transaction_no) AS level FROM lines
),
held AS (
    SELECT *, greatest(level - money, 0) AS low, min(level) OVER (PARTITION BY loan_id ORDER BY paid_date, transaction_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS high
    FROM levels
),
owed AS (
    SELECT loan_id, due_date, installment_id, coalesce(principal, 0) + coalesce(interest, 0) AS debt FROM installments
),
debts AS (
    SELECT *, sum(debt) OVER (PARTITION BY loan_id ORDER BY due_date, installment_id) AS high FROM owed WHERE debt > 0
),
spans AS (
    SELECT loan_id, due_date, installment_id, high - debt AS low, high FROM debts
    UNION ALL
    SELECT h.loan_id, NULL, NULL, coalesce(max(d.high), 0), 1e15 FROM (SELECT DISTINCT loan_id FROM held) h LEFT JOIN debts d USING (loan_id) GROUP BY h.loan_id
)
SELECT h.transaction_no, h.loan_id, s.installment_id, h.paid_date, CAST(least(h.high, s.high) - greatest(h.low, s.low) AS DECIMAL(18, 2)) AS amount,
       CAST(h.paid_date - s.due_date AS INTEGER) AS days_late
FROM held h JOIN spans s ON s.loan_id = h.loan_id AND least(h.high, s.high) > greatest(h.low, s.low)
