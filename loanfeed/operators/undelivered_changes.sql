-- Loans with movements recorded after the ledger state that the feed last accepted.
WITH ticks AS (SELECT run_id, max(ts) AS ts FROM service_runs GROUP BY run_id),
delivered AS (
    SELECT object_key AS loan_id, max(coalesce(ts, finished_at)) AS delivered_as_of
    FROM delivery_responses LEFT JOIN ticks USING (run_id)
    WHERE ok AND end_point = 'https://feed.example.invalid/api/v1/balances'
    GROUP BY object_key
)
SELECT l.loan_id, delivered_as_of, count(*) AS pending_movements, min(recorded_at) AS oldest_pending_at, max(recorded_at) AS latest_pending_at
FROM loans l JOIN movements USING (loan_id) LEFT JOIN delivered USING (loan_id)
WHERE delivered_as_of IS NULL OR recorded_at > delivered_as_of
GROUP BY l.loan_id, delivered_as_of
