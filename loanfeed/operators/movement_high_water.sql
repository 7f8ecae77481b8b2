-- Greatest movement id of the business date and the movements on it.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date')
SELECT p.as_of AS business_date, max(m.movement_id) AS high_water, count(m.movement_id) AS movements_on_date
FROM p LEFT JOIN movements m ON m.op_date = p.as_of
GROUP BY p.as_of
