-- The 100 loans with most movements.
WITH per_loan AS (
    SELECT loan_id, count(*) AS movements, count(DISTINCT op_date) AS active_days,
           min(op_date) AS first_op_date, max(op_date) AS last_op_date
    FROM movements GROUP BY loan_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY movements DESC, loan_id ASC) AS rn FROM per_loan
)
SELECT CAST(rn AS INTEGER) AS rank, loan_id, movements, active_days, first_op_date, last_op_date,
       CAST(movements AS DOUBLE) / (SELECT count(*) FROM movements) AS share
FROM ranked WHERE rn <= 100
