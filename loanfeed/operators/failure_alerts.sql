-- Failing ticks that alert: the first nine of a streak and every twentieth.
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
SELECT run_id, service_id, ts, failure_count,
       CASE WHEN failure_count > 10 AND failure_count % 20 = 0
            THEN CAST(date_diff('microsecond', first_failure, ts) AS DOUBLE) / 1000000.0 END AS elapsed_seconds
FROM streaks
WHERE outcome = 'failure' AND (failure_count < 10 OR failure_count % 20 = 0)
