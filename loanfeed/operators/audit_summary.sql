-- Per run: audit entries sent, stored and not stored.
WITH d AS (SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message, ok, elapsed_ms FROM delivery_responses WHERE end_point = 'https://audit.example.invalid/api/v1/requests')
SELECT run_id, count(*) AS audit_entries, count(*) FILTER (WHERE ok) AS stored, count(*) FILTER (WHERE NOT ok) AS not_stored
FROM d GROUP BY run_id
