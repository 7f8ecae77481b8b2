-- Customers owning at least one profiled loan.
WITH freq AS (
    SELECT upper(trim(frequency_id)) AS fid, min(upper(description)) AS frequency_label
    FROM frequencies GROUP BY 1
),
profile AS (
    SELECT l.loan_id, l.customer_id,
           CASE WHEN l.product_id = 1007 THEN 'L24' WHEN l.product_id = 1008 THEN 'L25'
                ELSE CAST(l.product_id AS VARCHAR) END AS product_code,
           l.branch_id,
           CAST(date_diff('day', l.start_date, l.maturity_date) AS INTEGER) AS term_days,
           CASE upper(trim(l.status)) WHEN 'P' THEN '0002' WHEN 'C' THEN '0008' ELSE '0001' END AS status_code,
           CAST(coalesce(c.authorized, l.amount) AS DECIMAL(12,2)) AS credit_limit,
           CAST(coalesce(c.available, 0) AS DECIMAL(12,2)) AS available_credit,
           CAST(l.cap_current + l.cap_late + l.cap_overdue + l.cap_not_payable AS DECIMAL(12,2)) AS principal_balance,
           CAST(l.cap_late + l.cap_overdue AS DECIMAL(12,2)) AS overdue_principal,
           CAST(l.int_accrued + l.int_late + l.int_overdue + l.int_off_book AS DECIMAL(12,2)) AS interest_balance,
           CAST(l.pen_current + l.pen_overdue + l.pen_nonperforming AS DECIMAL(12,2)) AS penalty_balance,
           l.start_date, f.frequency_label, l.fixed_rate, l.first_default_date, l.status
    FROM loans l
    JOIN freq f ON upper(trim(l.frequency_id)) = f.fid
    LEFT JOIN credit_lines c ON c.credit_line_id = l.credit_line_id
    WHERE l.product_id IN (SELECT product_id FROM products)
)
SELECT customer_id, tax_id, national_id, external_person_id, account_no
FROM customers
WHERE customer_id IN (SELECT customer_id FROM profile)
