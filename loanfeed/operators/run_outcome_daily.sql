-- Per service and day: ticks by outcome, first and last tick.
SELECT service_id, CAST(ts AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       count(*) FILTER (WHERE outcome = 'exception') AS exceptions,
       min(ts) AS first_tick, max(ts) AS last_tick
FROM service_runs
GROUP BY 1, 2
