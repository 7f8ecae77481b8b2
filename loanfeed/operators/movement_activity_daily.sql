-- Per operation date: movements, loans, id range, late rows, charged and credited amounts.
SELECT op_date, count(*) AS movements, count(DISTINCT loan_id) AS loans,
       min(movement_id) AS min_movement_id, max(movement_id) AS max_movement_id,
       count(*) FILTER (WHERE CAST(recorded_at AS DATE) > op_date) AS late_rows,
       CAST(coalesce(sum(CASE WHEN upper(trim(nature)) = 'C' THEN amount END), 0) AS DECIMAL(18,2)) AS amount_charged,
       CAST(coalesce(sum(CASE WHEN upper(trim(nature)) = 'A' THEN amount END), 0) AS DECIMAL(18,2)) AS amount_credited
FROM movements
GROUP BY op_date
