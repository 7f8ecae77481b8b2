-- The 100 customers with most overdue principal over their reported loans.
WITH p AS (SELECT CAST(value AS DATE) AS as_of FROM ledger_params WHERE key = 'business_date'),
freq AS (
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
),
inst AS (
    SELECT i.loan_id,
           round(sum(CASE WHEN i.payable_date < p.as_of AND date_diff('day', i.payable_date, p.as_of) BETWEEN 1 AND 30 THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable END), 0) AS band1,
           round(sum(CASE WHEN i.payable_date < p.as_of AND date_diff('day', i.payable_date, p.as_of) BETWEEN 31 AND 60 THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable END), 0) AS band2,
           round(sum(CASE WHEN i.payable_date < p.as_of AND date_diff('day', i.payable_date, p.as_of) BETWEEN 61 AND 90 THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable END), 0) AS band3,
           round(sum(CASE WHEN i.payable_date < p.as_of AND date_diff('day', i.payable_date, p.as_of) BETWEEN 91 AND 99999999 THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable END), 0) AS band4,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 0 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p0, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 0 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i0,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 1 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p1, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 1 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i1,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 2 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p2, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 2 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i2,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 3 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p3, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 3 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i3,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 4 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p4, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 4 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i4,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 5 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p5, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 5 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i5,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 6 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p6, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 6 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i6,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 7 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p7, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 7 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i7,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 8 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p8, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 8 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i8,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 9 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p9, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 9 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i9,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 10 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p10, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 10 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i10,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 11 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p11, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 11 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i11,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 12 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p12, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 12 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i12,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 13 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p13, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 13 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i13,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 14 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p14, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 14 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i14,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 15 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p15, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 15 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i15,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 16 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p16, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 16 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i16,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 17 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p17, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 17 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i17,
           sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 18 THEN CAST(CASE WHEN i.due_date < p.as_of THEN i.cap_current + i.cap_late + i.cap_overdue + i.cap_not_payable ELSE i.principal END AS DECIMAL(12,2)) END) AS p18, sum(CASE WHEN upper(trim(i.status)) <> 'P' AND ((year(i.due_date) - year(p.as_of)) * 12 + (month(i.due_date) - month(p.as_of))) = 18 THEN CAST(CASE WHEN i.due_date > p.as_of THEN i.int_accrued + i.int_late + i.int_overdue + i.int_off_book ELSE i.int_accrued + i.int_late + i.int_overdue + i.int_off_book + (i.interest - i.accrued_to_date) END AS DECIMAL(12,2)) END) AS i18,
           min(CASE WHEN upper(trim(i.status)) IN ('A', 'B') THEN i.due_date END) AS oldest_arrears_due
    FROM installments i, p
    GROUP BY i.loan_id
),
records AS (
    SELECT s.loan_id,
           CAST(s.customer_id AS VARCHAR) AS IdentificadorPartner,
           s.product_code AS IdProducto,
           s.branch_id AS NumeroTienda,
           s.status_code AS EstatusCuenta,
           s.principal_balance AS SaldoCuenta,
           CAST(coalesce(s.overdue_principal, 0) AS DECIMAL(12,2)) AS VencidoCapital,
           CAST(coalesce(x.band1, 0) AS DECIMAL(12,2)) AS VencidoCapital30Dias,
           CAST(coalesce(x.band2, 0) AS DECIMAL(12,2)) AS VencidoCapital60Dias,
           CAST(coalesce(x.band3, 0) AS DECIMAL(12,2)) AS VencidoCapital90Dias,
           CAST(coalesce(x.band4, 0) AS DECIMAL(12,2)) AS VencidoCapitalMas90Dias,
           s.interest_balance AS SaldoInteresFinanciero,
           s.penalty_balance AS InteresMoratorio,
           CAST(date_diff('day', coalesce(x.oldest_arrears_due, p.as_of), p.as_of) AS INTEGER) AS DiasVencido,
           CAST(coalesce(x.p0 + round(CAST(x.i0 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes00,
           CAST(coalesce(x.p1 + round(CAST(x.i1 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes01,
           CAST(coalesce(x.p2 + round(CAST(x.i2 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes02,
           CAST(coalesce(x.p3 + round(CAST(x.i3 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes03,
           CAST(coalesce(x.p4 + round(CAST(x.i4 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes04,
           CAST(coalesce(x.p5 + round(CAST(x.i5 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes05,
           CAST(coalesce(x.p6 + round(CAST(x.i6 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes06,
           CAST(coalesce(x.p7 + round(CAST(x.i7 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes07,
           CAST(coalesce(x.p8 + round(CAST(x.i8 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes08,
           CAST(coalesce(x.p9 + round(CAST(x.i9 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes09,
           CAST(coalesce(x.p10 + round(CAST(x.i10 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes10,
           CAST(coalesce(x.p11 + round(CAST(x.i11 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes11,
           CAST(coalesce(x.p12 + round(CAST(x.i12 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes12,
           CAST(coalesce(x.p13 + round(CAST(x.i13 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes13,
           CAST(coalesce(x.p14 + round(CAST(x.i14 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes14,
           CAST(coalesce(x.p15 + round(CAST(x.i15 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes15,
           CAST(coalesce(x.p16 + round(CAST(x.i16 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes16,
           CAST(coalesce(x.p17 + round(CAST(x.i17 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes17,
           CAST(coalesce(x.p18 + round(CAST(x.i18 AS DECIMAL(18,2)) * (SELECT CAST(value AS DECIMAL(4,2)) FROM ledger_params WHERE key = 'tax_factor'), 2), 0) AS DECIMAL(12,2)) AS PagoMes18
    FROM profile s
    CROSS JOIN p
    JOIN customers c ON c.customer_id = s.customer_id
    LEFT JOIN inst x ON x.loan_id = s.loan_id
    WHERE s.status IS NOT NULL AND upper(trim(s.status)) NOT IN ('P', 'C', 'K')
),
per_customer AS (
    SELECT CAST(IdentificadorPartner AS BIGINT) AS customer_id, CAST(coalesce(sum(VencidoCapital), 0) AS DECIMAL(18,2)) AS overdue_principal,
           count(*) AS loans, CAST(max(DiasVencido) AS INTEGER) AS max_days_past_due
    FROM records GROUP BY 1
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY overdue_principal DESC, customer_id ASC) AS rn FROM per_customer
)
SELECT CAST(rn AS INTEGER) AS rank, customer_id, overdue_principal, loans, max_days_past_due
FROM ranked WHERE rn <= 100
