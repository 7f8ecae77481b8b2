-- Per run: feed records processed, succeeded, failed and seconds to the last reply.
WITH d AS (SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message, ok, elapsed_ms FROM delivery_responses WHERE end_point = 'https://feed.example.invalid/api/v1/balances'),
per_run AS (
    SELECT run_id, count(*) AS processed, count(*) FILTER (WHERE ok) AS succeeded,
           count(*) FILTER (WHERE NOT ok) AS failed, max(finished_at) AS last_reply
    FROM d GROUP BY run_id
)
SELECT r.run_id, r.processed, r.succeeded, r.failed,
       CAST(date_diff('microsecond', s.ts, r.last_reply) AS DOUBLE) / 1000000.0 AS run_seconds
FROM per_run r LEFT JOIN service_runs s ON s.run_id = r.run_id
