-- The 19 calendar months of the dues horizon.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date')
SELECT CAST(t.k AS INTEGER) AS month_offset,
       'PAGOMES' || lpad(CAST(t.k AS VARCHAR), 2, '0') AS label,
       CAST(date_trunc('month', last_day(p.as_of + to_months(CAST(t.k AS INTEGER)))) AS DATE) AS month_start,
       CAST(last_day(p.as_of + to_months(CAST(t.k AS INTEGER))) AS DATE) AS month_end
FROM range(19) AS t(k), p
