-- The rows and leads that must be landed per extract and day.
SELECT extract_name, run_date, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads,
    count(*) - count(lead_id) AS n_without_lead
FROM (
    SELECT 'applications' AS extract_name, snapshot_date AS run_date, lead_id FROM applications
    UNION ALL SELECT 'leads', DATE '2026-10-07', lead_id FROM leads
    UNION ALL SELECT 'tradelines', DATE '2026-10-07', lead_id FROM tradelines
    UNION ALL SELECT 'demographics', DATE '2026-10-07', lead_id FROM demographics
)
GROUP BY ALL
