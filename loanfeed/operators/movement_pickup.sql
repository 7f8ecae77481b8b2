-- Per movement, the poll of service 1 that picked it up; the cursor before a poll is the greatest id seen by the polls before it.
WITH polls AS (
    SELECT run_id, ts, row_number() OVER (ORDER BY ts, run_id) AS n
    FROM service_runs
    WHERE service_id = 1 AND outcome = 'success' AND hour(ts) * 60 + minute(ts) BETWEEN 360 AND 1380
),
sees AS (
    SELECT p.n, p.run_id, p.ts, m.movement_id
    FROM polls p JOIN movements m ON m.op_date = CAST(p.ts AS DATE) AND m.recorded_at <= p.ts
),
cursors AS (
    SELECT p.n, coalesce(max(max(s.movement_id)) OVER (ORDER BY p.n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM polls p LEFT JOIN sees s ON s.n = p.n
    GROUP BY p.n
),
taken AS (
    SELECT s.movement_id, min_by(s.run_id, s.n) AS run_id, min(s.ts) AS ts
    FROM sees s JOIN cursors c ON c.n = s.n AND s.movement_id > c.before
    GROUP BY s.movement_id
)
SELECT m.movement_id, m.loan_id, m.op_date, t.run_id, t.ts AS picked_up_at, date_diff('microsecond', m.recorded_at, t.ts) / 1000000.0::DOUBLE AS wait_seconds
FROM movements m LEFT JOIN taken t USING (movement_id)
