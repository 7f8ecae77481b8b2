-- Each service tick flagged as inside the 06:00-23:01 active hours.
SELECT run_id, service_id, ts, (hour(ts) * 60 + minute(ts) >= 360 AND hour(ts) * 60 + minute(ts) < 1381) AS active FROM service_runs
