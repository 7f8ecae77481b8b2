-- Per tick: consecutive failures of its service so far and when the streak began.
WITH seg AS (
    SELECT *, count(*) FILTER (WHERE outcome = 'success')
                  OVER (PARTITION BY service_id ORDER BY ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_no
    FROM service_runs
),
streaks AS (
    SELECT run_id, service_id, ts, outcome,
           count(*) FILTER (WHERE outcome = 'failure')
               OVER (PARTITION BY service_id, streak_no ORDER BY ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS failure_count,
           min(CASE WHEN outcome = 'failure' THEN ts END)
               OVER (PARTITION BY service_id, streak_no ORDER BY ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS first_failure
    FROM seg
)
SELECT run_id, service_id, ts, outcome, failure_count,
       CASE WHEN failure_count > 0 THEN first_failure END AS streak_started_at
FROM streaks
