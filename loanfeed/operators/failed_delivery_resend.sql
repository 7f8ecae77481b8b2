-- Loans whose latest feed delivery failed.
WITH d AS (SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message, ok, elapsed_ms FROM delivery_responses WHERE end_point = 'https://feed.example.invalid/api/v1/balances'),
latest AS (
    SELECT object_key, max(finished_at) AS last_at FROM d GROUP BY object_key
),
tied AS (
    SELECT d.* FROM d JOIN latest l ON l.object_key = d.object_key AND d.finished_at = l.last_at
),
pick AS (
    SELECT object_key, finished_at, status_code, reason,
           row_number() OVER (PARTITION BY object_key ORDER BY (NOT ok) DESC, status_code DESC, reason DESC) AS rn,
           bool_or(NOT ok) OVER (PARTITION BY object_key) AS any_failed
    FROM tied
)
SELECT p.object_key, p.status_code AS last_status_code, p.reason AS last_reason, p.finished_at AS last_attempt_at,
       (SELECT count(*) FROM d WHERE d.object_key = p.object_key AND NOT d.ok) AS failed_attempts
FROM pick p WHERE p.rn = 1 AND p.any_failed
