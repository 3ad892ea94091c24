-- The counts of an underwriting run.
SELECT 'leads_read' AS metric, count(*) AS n FROM leads
UNION ALL SELECT 'tradelines_read', count(*) FROM tradelines
UNION ALL SELECT 'leads_expired', count(*) FROM prepared_leads WHERE NOT fresh
UNION ALL SELECT 'obligation_rows', count(*) FROM adjusted_emi
UNION ALL SELECT 'obligation_leads', count(DISTINCT lead_id) FROM adjusted_emi
UNION ALL SELECT 'decision_rows', count(*) FROM underwrite
UNION ALL SELECT 'income_missing', count(*) FROM policy_checks WHERE income_missing
UNION ALL SELECT 'limit_unresolved', count(*) FROM policy_checks WHERE exposure_limit IS NULL
UNION ALL SELECT 'product=' || coalesce(product, '(none)'), count(*) FROM underwrite GROUP BY 1
UNION ALL SELECT 'decision=' || decision, count(*) FROM underwrite GROUP BY 1
