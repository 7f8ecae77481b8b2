-- Per operation date over the whole movement log: movements, distinct loans, greatest id.
SELECT op_date, count(*) AS movements, count(DISTINCT loan_id) AS loans, max(movement_id) AS max_movement_id
FROM movements
GROUP BY op_date
