-- Share of each product's loans still free of default at each age with a default.
WITH today AS (SELECT CAST(value AS DATE) AS d FROM ledger_params WHERE key = 'business_date'),
watched AS (
    SELECT product_id, coalesce(first_default_date <= d, false) AS defaulted,
           greatest(0, CASE WHEN first_default_date <= d THEN first_default_date
                WHEN status IS NULL OR upper(trim(status)) IN ('P', 'C', 'K') THEN least(d, maturity_date) ELSE d END - start_date) AS age_days
    FROM loans, today
),
risks AS (
    SELECT a.product_id, a.age_days, (SELECT count(*) FROM watched w WHERE w.product_id = a.product_id AND w.age_days >= a.age_days) AS at_risk, count(*) AS defaults
    FROM watched a WHERE a.defaulted GROUP BY a.product_id, a.age_days
)
SELECT product_id, CAST(age_days AS INTEGER) AS age_days, at_risk, defaults,
       (SELECT product(1 - b.defaults / b.at_risk) FROM risks b WHERE b.product_id = a.product_id AND b.age_days <= a.age_days) AS survival
FROM risks a
