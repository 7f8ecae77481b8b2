-- Replies per endpoint, status code and reason.
WITH d AS (SELECT DISTINCT run_id, finished_at, object_key, original_request, end_point, status_code, reason, text, message, ok, elapsed_ms FROM delivery_responses)
SELECT end_point, status_code, reason, count(*) AS responses, count(DISTINCT object_key) AS loans,
       count(*) FILTER (WHERE ok) AS ok_responses, avg(elapsed_ms) AS mean_elapsed_ms
FROM d GROUP BY end_point, status_code, reason
