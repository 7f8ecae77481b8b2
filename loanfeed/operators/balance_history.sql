-- Each loan's balance over time: for every day that ends a period, today's balance less the movements after it.
WITH today AS (SELECT CAST(value AS DATE) AS d FROM ledger_params WHERE key = 'business_date'),
signed AS (
    SELECT loan_id, op_date, CASE upper(trim(nature)) WHEN 'C' THEN coalesce(amount, 0) WHEN 'A' THEN -coalesce(amount, 0) ELSE 0 END AS change
    FROM movements WHERE op_date <= (SELECT d FROM today)
),
changes AS (SELECT loan_id, op_date FROM signed GROUP BY ALL HAVING sum(change) <> 0),
ends AS (
    SELECT loan_id, CAST(op_date - 1 AS DATE) AS valid_to FROM changes
    UNION ALL
    SELECT loan_id, (SELECT d FROM today) FROM loans
),
owed AS (
    SELECT loan_id, coalesce(cap_current, 0) + coalesce(cap_late, 0) + coalesce(cap_overdue, 0) + coalesce(cap_not_payable, 0) + coalesce(int_accrued, 0)
           + coalesce(int_late, 0) + coalesce(int_overdue, 0) + coalesce(int_off_book, 0) + coalesce(pen_current, 0) + coalesce(pen_overdue, 0)
           + coalesce(pen_nonperforming, 0) AS balance
    FROM loans
)
SELECT o.loan_id, (SELECT max(c.op_date) FROM changes c WHERE c.loan_id = o.loan_id AND c.op_date <= e.valid_to) AS valid_from, e.valid_to,
       CAST(o.balance - coalesce((SELECT sum(s.change) FROM signed s WHERE s.loan_id = o.loan_id AND s.op_date > e.valid_to), 0) AS DECIMAL(20, 2)) AS balance
FROM owed o JOIN ends e USING (loan_id)
