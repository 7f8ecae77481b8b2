-- Every loan with its legacy ids, or one row of nulls.
SELECT l.loan_id, x.legacy_loan_id, x.migrated_on
FROM loans l LEFT JOIN loan_xref x ON x.loan_id = l.loan_id
