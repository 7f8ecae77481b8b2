-- Per movement: position within its loan and running balance of charges minus credits.
SELECT movement_id, loan_id, op_date,
       row_number() OVER (PARTITION BY loan_id ORDER BY movement_id) AS movement_seq,
       CAST(sum(CASE upper(trim(nature)) WHEN 'C' THEN coalesce(amount, 0) WHEN 'A' THEN -coalesce(amount, 0) ELSE 0 END)
            OVER (PARTITION BY loan_id ORDER BY movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS running_balance
FROM movements
