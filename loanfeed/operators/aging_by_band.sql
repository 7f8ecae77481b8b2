-- Overdue principal per loan and aging band, rounded to whole units.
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
SELECT a.loan_id, CAST(b.band_id AS INTEGER) AS band_id, b.label, count(*) AS installments,
       CAST(round(sum(a.outstanding), 0) AS DECIMAL(12,2)) AS outstanding_principal
FROM aged a JOIN bands b ON a.days_late BETWEEN b.lower_days AND b.upper_days
GROUP BY a.loan_id, b.band_id, b.label
