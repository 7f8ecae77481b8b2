-- Movements recorded on a later calendar day than their operation date.
SELECT movement_id, loan_id, op_date, recorded_at,
       CAST(date_diff('day', op_date, CAST(recorded_at AS DATE)) AS INTEGER) AS days_late
FROM movements
WHERE op_date < CAST(recorded_at AS DATE)
