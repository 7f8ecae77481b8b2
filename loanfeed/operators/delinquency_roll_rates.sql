-- Where the loans of each days-past-due bucket stood one month later.
WITH once AS (SELECT DISTINCT * FROM loan_month_ends),
rows AS (
    SELECT loan_id, month_end, principal_balance,
           CASE WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
                WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS bucket
    FROM once
),
moved AS (
    SELECT a.month_end, a.bucket AS from_bucket, coalesce(b.bucket, 'gone') AS to_bucket, count(*) AS loans,
           CAST(coalesce(sum(a.principal_balance), 0) AS DECIMAL(18, 2)) AS principal_balance
    FROM rows a LEFT JOIN rows b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + INTERVAL 1 DAY)
    WHERE a.month_end < (SELECT max(month_end) FROM rows)
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_end, from_bucket) AS share FROM moved
