-- First tick of each quiet period per service.
WITH ticks AS (
    SELECT run_id, service_id, ts, (hour(ts) * 60 + minute(ts) >= 360 AND hour(ts) * 60 + minute(ts) < 1381) AS active,
           lag((hour(ts) * 60 + minute(ts) >= 360 AND hour(ts) * 60 + minute(ts) < 1381)) OVER (PARTITION BY service_id ORDER BY ts, run_id) AS prev_active
    FROM service_runs
)
SELECT run_id, service_id, ts FROM ticks
WHERE NOT active AND (prev_active IS NULL OR prev_active)
