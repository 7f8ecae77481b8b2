-- Pairs of customers whose identifiers are one edit apart, by comparing all values of similar length.
WITH held AS (
    SELECT identifier, customer_id, upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS value
    FROM (SELECT customer_id, tax_id, national_id, external_person_id FROM customers) UNPIVOT (value FOR identifier IN (tax_id, national_id, external_person_id))
),
known AS (SELECT DISTINCT identifier, value FROM held WHERE value <> ''),
near AS (
    SELECT a.identifier, a.value, b.value AS other FROM known a JOIN known b
    ON a.identifier = b.identifier AND a.value <> b.value AND abs(length(a.value) - length(b.value)) <= 1 AND levenshtein(a.value, b.value) = 1
)
SELECT n.identifier, a.customer_id, b.customer_id AS other_customer_id, n.value, n.other AS other_value
FROM near n JOIN held a ON a.identifier = n.identifier AND a.value = n.value JOIN held b ON b.identifier = n.identifier AND b.value = n.other
WHERE a.customer_id < b.customer_id
