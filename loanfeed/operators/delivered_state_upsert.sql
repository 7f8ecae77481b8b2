-- Per loan, the newest accepted feed document and how many runs delivered it.
WITH ok AS (SELECT * FROM delivery_responses WHERE end_point = 'https://feed.example.invalid/api/v1/balances' AND ok),
ranked AS (
    SELECT object_key, finished_at, run_id, original_request,
           row_number() OVER (PARTITION BY object_key ORDER BY finished_at DESC, run_id DESC, original_request DESC) AS rn,
           count(DISTINCT run_id) OVER (PARTITION BY object_key) AS accepted_runs
    FROM ok
)
SELECT object_key, finished_at AS delivered_at, run_id, original_request AS payload, accepted_runs
FROM ranked WHERE rn = 1
