-- Distinct failed feed deliveries with what was sent.
WITH d AS (SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message, ok, elapsed_ms FROM delivery_responses WHERE end_point = 'https://feed.example.invalid/api/v1/balances')
SELECT run_id, object_key, finished_at, status_code, reason, text, original_request FROM d WHERE NOT ok
