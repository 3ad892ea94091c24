-- The lender behind each reported name, with its alias applied once.
SELECT DISTINCT institution, coalesce(text_value, $trimmed(institution)) AS lender
FROM tradelines
LEFT JOIN policy_terms ON term = 'alias_to' AND term_key = $trimmed(institution)
