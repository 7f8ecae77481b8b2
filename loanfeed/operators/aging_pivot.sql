-- One row per aged loan, a zero-filled column per aging band in whole units.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date'),
aged AS (
    SELECT i.loan_id, date_diff('day', i.payable_date, p.as_of) AS days_late,
           i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable AS outstanding
    FROM installments i, p
    WHERE i.payable_date < p.as_of
),
bands AS (
    SELECT * FROM (VALUES (1, 1, 30, 'VDO30'), (2, 31, 60, 'VDO60'), (3, 61, 90, 'VDO90'), (4, 91, 99999999, 'VDOM90'))
        AS t(band_id, lower_days, upper_days, label)
)
SELECT a.loan_id,
       CAST(coalesce(round(sum(CASE WHEN b.band_id = 1 THEN a.outstanding END), 0), 0) AS DECIMAL(12,2)) AS VDO30,
       CAST(coalesce(round(sum(CASE WHEN b.band_id = 2 THEN a.outstanding END), 0), 0) AS DECIMAL(12,2)) AS VDO60,
       CAST(coalesce(round(sum(CASE WHEN b.band_id = 3 THEN a.outstanding END), 0), 0) AS DECIMAL(12,2)) AS VDO90,
       CAST(coalesce(round(sum(CASE WHEN b.band_id = 4 THEN a.outstanding END), 0), 0) AS DECIMAL(12,2)) AS VDOM90
FROM aged a LEFT JOIN bands b ON a.days_late BETWEEN b.lower_days AND b.upper_days
GROUP BY a.loan_id
