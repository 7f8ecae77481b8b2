-- Per run over distinct feed replies: processed, succeeded, failed and last reply time.
WITH d AS (
    SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message,
           ok, elapsed_ms
    FROM delivery_responses
    WHERE end_point = 'https://feed.example.invalid/api/v1/balances'
)
SELECT run_id, count(*) AS processed, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
       max(finished_at) AS last_finished_at
FROM d GROUP BY run_id
