-- Expected loans and principal per bucket for 12 months, by the average moves of all months.
WITH RECURSIVE once AS (SELECT DISTINCT * FROM loan_month_ends),
named AS (
    SELECT loan_id, month_end, coalesce(principal_balance, 0)::DOUBLE AS principal,
           CASE WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
                WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS bucket
    FROM once
),
buckets AS (SELECT unnest(['current', '1-30', '31-60', '61-90', '91+', 'gone']) AS bucket),
moves AS (
    SELECT a.bucket AS source, coalesce(b.bucket, 'gone') AS target, count(*) AS n
    FROM named a LEFT JOIN named b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + INTERVAL 1 DAY)
    WHERE a.month_end < (SELECT max(month_end) FROM named) GROUP BY ALL
),
rates AS (
    SELECT source, target, n / sum(n) OVER (PARTITION BY source) AS rate FROM moves
    UNION ALL SELECT bucket, bucket, 1 FROM buckets WHERE bucket NOT IN (SELECT source FROM moves)
),
ahead AS (
    SELECT 0 AS months_ahead, b.bucket, count(n.loan_id)::DOUBLE AS loans, coalesce(sum(n.principal), 0)::DOUBLE AS principal
    FROM buckets b LEFT JOIN named n ON n.bucket = b.bucket AND n.month_end = (SELECT max(month_end) FROM named) GROUP BY b.bucket
    UNION ALL
    SELECT months_ahead + 1, target, loans, principal FROM (
        SELECT a.months_ahead, b.bucket AS target, sum(a.loans * coalesce(r.rate, 0)) AS loans, sum(a.principal * coalesce(r.rate, 0)) AS principal
        FROM ahead a CROSS JOIN buckets b LEFT JOIN rates r ON r.source = a.bucket AND r.target = b.bucket
        WHERE a.months_ahead < 12 GROUP BY a.months_ahead, b.bucket)
)
SELECT months_ahead, last_day((SELECT max(month_end) FROM named) + to_months(months_ahead)) AS month_end, bucket, loans, principal AS principal_balance FROM ahead
