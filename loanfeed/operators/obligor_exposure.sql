-- Open principal and unused credit of each person; records that share a tax id or national id, also through others, are one person.
WITH RECURSIVE ids AS (
    SELECT customer_id, 'T' || upper(regexp_replace(tax_id, '^\s+|\s+$', '', 'g')) AS id FROM customers
    UNION ALL
    SELECT customer_id, 'N' || upper(regexp_replace(national_id, '^\s+|\s+$', '', 'g')) FROM customers
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM ids a JOIN ids b ON a.id = b.id WHERE length(a.id) > 1),
reached AS (
    SELECT customer_id AS a, customer_id AS b FROM customers
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
persons AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS records FROM reached GROUP BY a),
held AS (
    SELECT customer_id, 1 AS loans, coalesce(cap_current, 0) + coalesce(cap_late, 0) + coalesce(cap_overdue, 0) + coalesce(cap_not_payable, 0) AS owed, CAST(0 AS DECIMAL(12, 2)) AS unused
    FROM loans WHERE upper(trim(status)) NOT IN ('P', 'C', 'K')
    UNION ALL
    SELECT customer_id, 0, 0, CASE WHEN available > 0 THEN available ELSE 0 END FROM credit_lines
)
SELECT coalesce(p.person_id, h.customer_id) AS person_id, coalesce(max(p.records), 1) AS customer_records, CAST(sum(loans) AS BIGINT) AS open_loans,
       sum(owed) AS principal_balance, sum(unused) AS unused_credit, sum(owed + unused) AS exposure,
       CAST(sum(owed + unused) AS DOUBLE) / nullif(CAST(sum(sum(owed + unused)) OVER () AS DOUBLE), 0) AS share
FROM held h LEFT JOIN persons p ON p.customer_id = h.customer_id
GROUP BY 1
